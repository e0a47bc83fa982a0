"""Parse titles such as `Some Film (1994)`, whose last five characters contain the release year."""

from pyspark.sql import Column
from pyspark.sql.functions import left, length, lit, right, substring, when

from ratewright.functions import ColumnOrName

YEAR_SUFFIX_LENGTH = 5


def title_prefix(title: ColumnOrName = "title") -> Column:
    """Return the title without its last five characters, or an empty string if it has five or fewer."""
    return left(title, length(title) - YEAR_SUFFIX_LENGTH)


def title_suffix(title: ColumnOrName = "title") -> Column:
    """Return the last five characters of the title."""
    return right(title, lit(YEAR_SUFFIX_LENGTH))


def release_year(title: ColumnOrName = "title") -> Column:
    """Extract the year if the title ends in four ASCII digits and `)`, otherwise return null."""
    suffix = title_suffix(title)
    return when(suffix.rlike(r"[0-9]{4}\)"), substring(suffix, 1, 4).try_cast("int"))
