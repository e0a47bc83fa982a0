"""Aggregations over array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, greatest, lit, size

from ratewright.functions import ColumnOrName


def array_sum(array: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return the sum of `func` applied to each element, or 0 for an empty array."""
    return aggregate(array, lit(0.0), lambda acc, x: acc + func(x))


def array_mean(array: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return the mean of `func` applied to each element, or 0 for an empty array."""
    return array_sum(array, func) / greatest(size(array), lit(1))
