"""Date expressions for epoch seconds. Day arithmetic keeps results in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, year

from ratewright.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def utc_date(ts: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(as_column(ts) / SECONDS_PER_DAY).cast("int"))


def review_year(ts: ColumnOrName = "ts") -> Column:
    """Return the UTC year of a rating timestamp."""
    return year(utc_date(ts))


def week_start(ts: ColumnOrName = "ts") -> Column:
    """Return the Monday of the UTC week containing the timestamp."""
    return trunc(utc_date(ts), "week")
