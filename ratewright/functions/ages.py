"""Movie age at rating time (the nostalgia index) and the age buckets used in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from ratewright.functions import ColumnOrName, as_column

# Bucketing scheme -> bucket label -> inclusive upper bound.
AGE_BUCKETS = {
    "four": {"0-20": 20, "21-35": 35, "36-60": 60, "61+": 100},
    "seven": {
        "0-10": 10,
        "11-20": 20,
        "21-30": 30,
        "31-40": 40,
        "41-50": 50,
        "51-74": 74,
        "75+": 100,
    },
}


def movie_age(
    review_yr: ColumnOrName = "review_yr", release_yr: ColumnOrName = "release_yr"
) -> Column:
    """Return the years from release to review. Negative ages are treated as data entry errors and clamped to 0."""
    years = as_column(review_yr) - as_column(release_yr)
    return when(years < 0, 0).otherwise(years)


def bucketize(value: ColumnOrName, upper_bounds: dict[str, float]) -> Column:
    """Return the label of the first bucket whose upper bound is at least `value`, or null if there is none."""
    value = as_column(value)
    return coalesce(
        *[when(value <= bound, label) for label, bound in upper_bounds.items()]
    )


def age_bucket(age: ColumnOrName = "movie_age", scheme: str = "four") -> Column:
    """Return the bucket label for an age, using one of the schemes in `AGE_BUCKETS`."""
    return bucketize(age, AGE_BUCKETS[scheme])
