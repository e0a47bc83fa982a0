"""Helpers for the rating scale, which runs from 0.5 to 5 stars in steps of 0.5."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, when

from ratewright.functions import ColumnOrName, as_column

MIN_STARS = 0.5
MAX_STARS = 5.0


def whole_star(rating: ColumnOrName = "rating") -> Column:
    """Round the rating down to an integer, so 0.5 becomes 0."""
    return floor(rating).cast("int")


def clip(
    value: ColumnOrName, upper: float = MAX_STARS, lower: float | None = None
) -> Column:
    """Clip a prediction to `upper` and, if given, `lower`. Unlike `least`, this preserves nulls."""
    value = as_column(value)
    clipped = when(value > upper, upper)
    if lower is not None:
        clipped = clipped.when(value < lower, lower)
    return clipped.otherwise(value)
