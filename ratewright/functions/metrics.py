"""Error metrics for evaluating predictions against actual ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt

from ratewright.functions import ColumnOrName, as_column


def error(prediction: ColumnOrName) -> Column:
    """Return the signed error: prediction minus rating."""
    return as_column(prediction) - col("rating")


def squared_error(prediction: ColumnOrName) -> Column:
    """Return the squared difference between prediction and rating."""
    return F.pow(error(prediction), 2)


def rmse(prediction: ColumnOrName) -> Column:
    """Return the root mean squared error over non-null predictions, or null if there are none."""
    return sqrt(avg(squared_error(prediction)))
