"""Measure distribution drift between new ratings and a model's training data.

Ratings are grouped into classes along four dimensions: rating value, movie, movie age and each of the movie's tags.
Two datasets are compared by their class shares, so only the class counts of the baseline (its profile) are needed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    expr,
    inline,
    lit,
    log2,
    row_number,
    struct,
    transform,
    try_divide,
    when,
)

from ratewright.functions.ages import movie_age
from ratewright.functions.dates import review_year, week_start
from ratewright.functions.genres import tags
from ratewright.functions.titles import release_year
from ratewright.operators.tallies import (
    count_by,
    merge_counts,
    rated,
    sum_counts_where,
    with_movie_details,
)
from ratewright.storage.scratch import materialize

DIMENSIONS = ("rating", "movie", "age", "tag")
NUM_TOP_SHIFTS = 5

_GROUP_KEYS = ["week_start", "dimension"]


def class_counts(ratings: DataFrame, movies: DataFrame, *keys: str) -> DataFrame:
    """Count ratings (`n`) per `dimension`, class `label` and any extra `keys`. An unknown age has a null label."""
    movie_counts = count_by(
        rated(ratings), *keys, "movie_id", review_year().alias("review_yr"), "rating"
    )

    def to_class(dimension: str, value: Column) -> Column:
        return struct(
            lit(dimension).alias("dimension"), value.cast("string").alias("label")
        )

    scalars = array(
        to_class("rating", col("rating")),
        to_class("movie", col("movie_id")),
        to_class("age", movie_age()),
    )
    classes = inline(
        concat(
            scalars,
            transform(coalesce("tags", array()), lambda tag: to_class("tag", tag)),
        )
    )
    enriched = with_movie_details(
        movie_counts, movies, release_yr=release_year(), tags=tags()
    )
    return merge_counts(
        enriched.select(*keys, "n", classes), *keys, "dimension", "label"
    )


def weekly_class_counts(feed: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute `class_counts` per `week_start` (Monday of the UTC week of receipt), deduplicating redelivered events."""
    events = rated(feed).select(
        "event_id",
        "movie_id",
        "rating",
        "ts",
        week_start("received_ts").alias("week_start"),
    )
    return class_counts(events.distinct(), movies, "week_start")


def class_shifts(weekly_counts: DataFrame, profile: DataFrame) -> DataFrame:
    """Join weekly class counts to the profile, adding `n_profile`, both shares and the divergence term `part`."""
    weekly_counts = materialize(weekly_counts)
    profile_totals = dict(merge_counts(profile, "dimension").collect())
    dimension_totals = [
        when(col("dimension") == name, profile_totals.get(name, 0))
        for name in DIMENSIONS
    ]
    # Small enough to broadcast: ten-digit epoch timestamps span fewer than 17,000 weeks.
    week_totals = broadcast(
        merge_counts(weekly_counts, *_GROUP_KEYS).withColumnRenamed("n", "week_total")
    )
    # A struct key makes the join null-safe. Each class has one row per week, so there is no key skew.
    join_key = struct("dimension", "label").alias("_class")
    return (
        weekly_counts.select("*", join_key)
        .join(profile.select(join_key, col("n").alias("n_profile")), "_class", "left")
        .fillna(0, ["n_profile"])
        .join(week_totals, _GROUP_KEYS)
        .withColumn("share", expr("n / week_total"))
        .withColumn(
            "profile_share", try_divide("n_profile", coalesce(*dimension_totals))
        )
        .select(
            *_GROUP_KEYS,
            "label",
            "n",
            "n_profile",
            "share",
            "profile_share",
            _jensen_shannon_part().alias("part")
        )
    )


def weekly_drift(shifts: DataFrame) -> DataFrame:
    """Return `n`, `n_unseen` (ratings in classes missing from the profile) and `divergence` per week and dimension.

    `divergence` is the Jensen-Shannon divergence in bits: 0 for identical distributions, 1 for disjoint ones, and
    null if either side is empty. A class missing from a week contributes half its profile share, so all such classes
    are covered by a single subtraction and need no rows of their own.
    """
    zero = lit(0).cast("long")
    null_double = lit(None).cast("double")
    # Ensure every week has a row for the tag dimension, even if none of its movies have tags.
    tag_placeholders = shifts.filter("dimension = 'rating'").withColumns(
        {
            "dimension": lit("tag"),
            "n": zero,
            "profile_share": null_double,
            "part": null_double,
        }
    )
    return (
        shifts.unionByName(tag_placeholders)
        .groupBy(_GROUP_KEYS)
        .agg(
            sum_counts_where().alias("n"),
            sum_counts_where(col("n_profile") == 0).alias("n_unseen"),
            F.abs(F.sum("part") + (1 - F.sum("profile_share")) / 2).alias("divergence"),
        )
    )


def largest_shifts(shifts: DataFrame, k: int = NUM_TOP_SHIFTS) -> DataFrame:
    """Return the top `k` classes by divergence contribution per week and dimension, with their rank in `place`."""
    rank = row_number().over(
        Window.partitionBy(_GROUP_KEYS).orderBy(desc("part"), "label")
    )
    return shifts.withColumn("place", rank).filter(col("place") <= k)


def _jensen_shannon_part() -> Column:
    shares = col("share"), col("profile_share")
    kl_terms = [when(p > 0, p * log2(2 * p / sum(shares))).otherwise(p) for p in shares]
    return sum(kl_terms) / 2
