"""Per-user tag preferences and how they vary across users."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, explode, isnull, lit, stddev_samp, when

from ratewright.concurrency import run_concurrently
from ratewright.operators.lookup import lookup
from ratewright.operators.profiles import explode_tastes, user_tag_stats
from ratewright.operators.ranking import top_with_ties
from ratewright.operators.salting import Salting
from ratewright.operators.tallies import (
    TrainingStats,
    as_means,
    aggregate_by_tag,
    aggregate_ratings,
    mean_from_stats,
)
from ratewright.storage.scratch import materialize

TOP_USERS = 100


def most_active_users(by_user: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """Return the top `k` users by rating count from per-user stats, including ties, with `n` and `place`."""
    return top_with_ties(by_user.select("user_id", "n"), "n", k)


def top_user_tag_means(
    ratings: DataFrame, movies: DataFrame, k: int = TOP_USERS
) -> DataFrame:
    """Compute the count and mean per tag for each top-`k` user, with their overall rating count as `user_n`."""
    top_users = materialize(most_active_users(aggregate_ratings(ratings, "user_id"), k))
    top_user_ratings = lookup(
        ratings, top_users.selectExpr("user_id", "n AS user_n"), "user_id", "inner"
    )
    return as_means(
        user_tag_stats(
            top_user_ratings,
            movies,
            "user_n",
            hot=Salting.of_counts(top_users, ["user_id"]),
        )
    )


def taste_profile(
    ratings: DataFrame, movies: DataFrame, k: int = TOP_USERS
) -> DataFrame:
    """Compute each `user_mean` per tag and the overall `genre_mean`. `top_user_n` is a top-`k` user's rating count."""
    stats = TrainingStats(
        aggregate_ratings(ratings, "movie_id"), aggregate_ratings(ratings, "user_id")
    )
    return _join_tag_means(lambda: user_tag_stats(ratings, movies), stats, movies, k)


def taste_profile_from_stats(
    stats: TrainingStats, movies: DataFrame | None, k: int = TOP_USERS
) -> DataFrame:
    """Compute `taste_profile` from stats that already contain the stored `user_profiles`."""
    return _join_tag_means(lambda: explode_tastes(stats.by_user), stats, movies, k)


def taste_spread(
    ratings: DataFrame, movies: DataFrame, k: int = TOP_USERS
) -> DataFrame:
    """Compute the count, mean and sample standard deviation of user means per tag, for cohorts `all` and `top`."""
    cohorts = when(isnull("top_user_n"), lit(["all"])).otherwise(lit(["all", "top"]))
    return (
        _user_means(
            user_tag_stats(ratings, movies),
            _top_users(aggregate_ratings(ratings, "user_id"), k),
        )
        .withColumn("cohort", explode(cohorts))
        .groupBy("genre", "cohort")
        .agg(
            count("*").alias("n_users"),
            avg("user_mean").alias("mean_of_means"),
            stddev_samp("user_mean").alias("sd_of_means"),
        )
    )


def _top_users(by_user: DataFrame, k: int) -> DataFrame:
    return materialize(
        most_active_users(by_user, k).selectExpr("user_id", "n AS top_user_n")
    )


def _user_means(by_user_and_tag: DataFrame, top_users: DataFrame) -> DataFrame:
    means = by_user_and_tag.select(
        "user_id", "genre", mean_from_stats().alias("user_mean")
    )
    return means.join(top_users, "user_id", "left")


def _join_tag_means(
    compute_user_tag_stats: Callable[[], DataFrame],
    stats: TrainingStats,
    movies: DataFrame | None,
    k: int,
) -> DataFrame:
    overall_means = aggregate_by_tag(stats.by_movie, movies).select(
        "genre", mean_from_stats().alias("genre_mean")
    )
    by_user_and_tag, top_users, tag_means = run_concurrently(
        overall_means.sparkSession,
        compute_user_tag_stats,
        lambda: _top_users(stats.by_user, k),
        lambda: materialize(overall_means),
    )
    profile = lookup(_user_means(by_user_and_tag, top_users), tag_means, "genre")
    return profile.select("user_id", "genre", "user_mean", "genre_mean", "top_user_n")
