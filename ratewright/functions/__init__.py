"""Column expressions for titles, genres, dates, ratings and error metrics. All of them run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that Catalyst does not inline it into downstream filters."""
    return explode(array(expr))
