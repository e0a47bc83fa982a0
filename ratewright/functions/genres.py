"""Parse genre strings such as `Comedy|Drama`. Matching is exact, with no trimming or case folding."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    get,
    lit,
    split,
    substring_index,
)

from ratewright.functions import ColumnOrName

SEPARATOR = "|"
SLOT_COUNT = 8

_SEPARATOR_PATTERN = r"\|"


def split_genres(genres: ColumnOrName = "genres") -> Column:
    """Split on the separator, preserving order, empty strings and duplicates."""
    return split(genres, _SEPARATOR_PATTERN)


def genre_tags(genres: ColumnOrName = "genres") -> Column:
    """Return the non-empty tags in order, including duplicates. Null input returns an empty array."""
    return array_remove(split_genres(coalesce(genres, lit(""))), "")


def tags(genres: ColumnOrName = "genres") -> Column:
    """Return the distinct non-empty tags. Null input returns an empty array."""
    return array_distinct(genre_tags(genres))


def has_tag(tag: str, genres: ColumnOrName = "genres") -> Column:
    """Check for an exact match on `tag`, so `Comedy` does not match `Dark-Comedy`."""
    return array_contains(split_genres(genres), tag)


def first_genre(genres: ColumnOrName = "genres") -> Column:
    """Return the text before the first separator, which may be empty."""
    return substring_index(genres, SEPARATOR, 1)


def slots(genres: ColumnOrName = "genres", count: int = SLOT_COUNT) -> list[Column]:
    """Split genres into `count` columns, padded with nulls. The last column holds any unsplit remainder."""
    parts = split(genres, _SEPARATOR_PATTERN, count)
    return [get(parts, position) for position in range(count)]
