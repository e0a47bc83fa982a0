"""Classify users by rating count and range, and filter out those with too few or near-constant ratings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ratewright.operators.lookup import lookup
from ratewright.operators.tallies import count_by, merge_counts, rated
from ratewright.storage.buckets import filter_by_keys
from ratewright.storage.scratch import (
    materialize,
    materialize_all,
    release,
    scratch_scope,
)

MIN_MOVIE_RATINGS = 10


@dataclass(frozen=True)
class CohortRules:
    """Cohort thresholds: the minimum rating count of an active user and the maximum range of a low-range user."""

    min_ratings: int = 10
    max_flat_range: float = 1.0

    def is_active(self) -> Column:
        """Return whether a `user_activity` row has at least `min_ratings` ratings."""
        return col("n") >= self.min_ratings

    def is_low_range(self) -> Column:
        """Return whether the rating range of a `user_activity` row is at most `max_flat_range`."""
        return rating_range() <= self.max_flat_range

    def is_informative(self) -> Column:
        """Return whether the user is active and not low-range."""
        return self.is_active() & ~self.is_low_range()


DEFAULT_RULES = CohortRules()


def rating_range() -> Column:
    """Return the maximum minus the minimum rating of a `user_activity` row."""
    return col("max_rating") - col("min_rating")


def unit_activity(ratings: DataFrame, *keys: str) -> DataFrame:
    """Convert each non-null rating to an activity row with `n` = 1, as input for `merge_activity`."""
    return rated(ratings).selectExpr(
        "user_id", *keys, "1L AS n", "rating AS min_rating", "rating AS max_rating"
    )


def merge_activity(activity: DataFrame, *keys: str) -> DataFrame:
    """Aggregate activity rows by `keys`."""
    return activity.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.min("min_rating").alias("min_rating"),
        F.max("max_rating").alias("max_rating"),
    )


def user_activity(ratings: DataFrame) -> DataFrame:
    """Return each user's rating count `n`, `min_rating` and `max_rating`."""
    return merge_activity(unit_activity(ratings), "user_id")


def flag_cohorts(activity: DataFrame, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Add `is_active` and `is_low_range` flags to `user_activity` rows."""
    return activity.withColumns(
        {"is_active": rules.is_active(), "is_low_range": rules.is_low_range()}
    )


def range_distribution(
    ratings: DataFrame, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Count active users (`n_users`) per `rating_range`."""
    active_users = user_activity(ratings).filter(rules.is_active())
    return active_users.groupBy(rating_range().alias("rating_range")).agg(
        count("*").alias("n_users")
    )


def filter_informative_users(
    ratings: DataFrame, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Return the non-null ratings of users who are active and not low-range."""
    informative_users = materialize(
        user_activity(ratings).filter(rules.is_informative()).select("user_id")
    )
    return lookup(rated(ratings), informative_users, "user_id", "left_semi")


def unseen_users(validation: DataFrame, training: DataFrame) -> DataFrame:
    """Return the validation users missing from the training set, with their validation rating count `n`."""
    return count_by(rated(validation), "user_id").join(
        training.select("user_id").distinct(), "user_id", "left_anti"
    )


def filter_k_core(
    ratings: DataFrame,
    rules: CohortRules = DEFAULT_RULES,
    min_movie_ratings: int = MIN_MOVIE_RATINGS,
) -> DataFrame:
    """Return the largest subset of ratings in which every user is informative and every movie has enough ratings.

    Dropping a user can push a movie below its threshold and vice versa, cascading for any number of iterations.
    The input is scanned only twice: to aggregate it to one row per user and movie, and to apply the final filter.
    After an initial full check, each iteration rechecks only the neighbours of the IDs dropped by the previous one.
    """
    below_min = col("n") < min_movie_ratings

    def find_uninformative_users(activity: DataFrame) -> DataFrame:
        return materialize(
            merge_activity(activity, "user_id")
            .filter(~rules.is_informative())
            .select("user_id")
        )

    with scratch_scope() as retain:
        edges = materialize(
            merge_activity(unit_activity(ratings, "movie_id"), "user_id", "movie_id"),
            "user_id",
        )
        initial_drops = find_uninformative_users(edges)
        remaining_edges = edges.join(initial_drops, "user_id", "left_anti")
        # Range-partition instead of bucketing, so that the rows of a hot movie are spread across many files.
        edge_keys = ["movie_id", "user_id"]
        raters, movie_counts = materialize_all(
            remaining_edges.select(edge_keys)
            .repartitionByRange(*edge_keys)
            .sortWithinPartitions(edge_keys),
            merge_counts(remaining_edges, "movie_id").withColumn(
                "just_dropped", below_min
            ),
        )

        cascaded_drops = initial_drops.limit(0)
        while True:
            neighbours = filter_by_keys(
                raters, movie_counts.filter("just_dropped").select("movie_id")
            ).select("user_id")
            to_recheck = filter_by_keys(
                edges,
                neighbours.distinct().join(cascaded_drops, "user_id", "left_anti"),
            )
            new_drops = find_uninformative_users(
                lookup(
                    to_recheck, movie_counts.filter(~below_min), "movie_id", "left_semi"
                )
            )
            if new_drops.isEmpty():
                break
            decrements = merge_counts(
                filter_by_keys(edges, new_drops), "movie_id"
            ).toDF("movie_id", "lost")
            new_count = col("n") - coalesce("lost", lit(0))
            just_dropped = (~below_min & (new_count < min_movie_ratings)).alias(
                "just_dropped"
            )
            stale_dfs = movie_counts, cascaded_drops, new_drops
            movie_counts, cascaded_drops = materialize_all(
                movie_counts.join(decrements, "movie_id", "left").select(
                    "movie_id", new_count.alias("n"), just_dropped
                ),
                cascaded_drops.unionByName(new_drops),
            )
            release(*stale_dfs)

        dropped_users = retain(initial_drops.unionByName(cascaded_drops))
        user_filtered = lookup(rated(ratings), dropped_users, "user_id", "left_anti")
        return lookup(
            user_filtered,
            retain(movie_counts).filter(~below_min),
            "movie_id",
            "left_semi",
            like=ratings,
        )
