"""Queries for user activity, genre preferences and filtering users for training."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators import cohorts, tastes
from ratewright.operators.profiles import user_tag_stats
from ratewright.operators.tallies import as_means, aggregate_ratings
from ratewright.queries import sql
from ratewright.sources.tables import read_table, read_tables


def user_genre_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean per user and genre tag."""
    return as_means(user_tag_stats(*read_tables(spark, data_dir, "ratings", "movies")))


USER_GENRE_MEANS_SQL = f"""{sql.WITH_LOG}
SELECT user_id, genre, count(*) AS n, avg(rating) AS mean_rating FROM tagged GROUP BY user_id, genre"""


def top_users_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users by rating count, including ties."""
    return tastes.most_active_users(
        aggregate_ratings(read_table(spark, data_dir, "ratings"), "user_id")
    )


TOP_USERS_WITH_TIES_SQL = (
    f"{sql.WITH_LOG} SELECT user_id, n, place FROM users WHERE place <= 100"
)


def top_user_genre_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean per genre tag for each of the 100 most active users, including ties."""
    return tastes.top_user_tag_means(*read_tables(spark, data_dir, "ratings", "movies"))


TOP_USER_GENRE_MEANS_SQL = f"""{sql.WITH_LOG}
SELECT user_id, genre, users.n AS user_n, count(*) AS n, avg(rating) AS mean_rating
FROM tagged JOIN users USING (user_id) WHERE place <= 100 GROUP BY user_id, genre, users.n"""


def user_vs_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's mean rating per genre tag with the tag's overall mean, and flag the most active users."""
    return tastes.taste_profile(*read_tables(spark, data_dir, "ratings", "movies"))


USER_VS_GENRE_PROFILE_SQL = f"""{sql.WITH_LOG}
SELECT DISTINCT user_id, genre, avg(rating) OVER (PARTITION BY user_id, genre) AS user_mean,
       avg(rating) OVER (PARTITION BY genre) AS genre_mean, CASE WHEN place <= 100 THEN n END AS top_user_n
FROM tagged JOIN users USING (user_id)"""


def user_genre_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of user means per genre tag, for all users and for the most active."""
    return tastes.taste_spread(*read_tables(spark, data_dir, "ratings", "movies"))


USER_GENRE_SPREAD_SQL = f"""{sql.WITH_LOG},
means AS (SELECT user_id, genre, place, avg(rating) AS mean FROM tagged JOIN users USING (user_id) GROUP BY ALL)
SELECT genre, cohort, count(*) AS n_users, avg(mean) AS mean_of_means, stddev_samp(mean) AS sd_of_means
FROM (SELECT *, 'all' AS cohort FROM means UNION ALL SELECT *, 'top' FROM means WHERE place <= 100)
GROUP BY genre, cohort"""


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users with at least ten ratings, and users with a rating range of at most one star."""
    return cohorts.flag_cohorts(
        cohorts.user_activity(read_table(spark, data_dir, "ratings"))
    )


USER_COHORTS_SQL = f"{sql.WITH_LOG} SELECT * EXCLUDE (place) FROM users"


def user_range_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users by rating range (maximum minus minimum rating)."""
    return cohorts.range_distribution(read_table(spark, data_dir, "ratings"))


USER_RANGE_DISTRIBUTION_SQL = f"""{sql.WITH_LOG}
SELECT max_rating - min_rating AS rating_range, count(*) AS n_users FROM users WHERE is_active GROUP BY ALL"""


def prune_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ratings to active users with a rating range of more than one star."""
    return cohorts.filter_informative_users(read_table(spark, data_dir, "ratings"))


PRUNE_USERS_SQL = f"{sql.WITH_LOG} SELECT user_id, movie_id, rating, ts FROM pruned"


def prune_to_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply k-core filtering: drop users and movies with too few ratings, and narrow-range users, until convergence."""
    return cohorts.filter_k_core(read_table(spark, data_dir, "ratings"))


PRUNE_TO_CORE_SQL = """
WITH RECURSIVE passes AS (
    SELECT *, true AS keep, false AS stable FROM ratings WHERE rating IS NOT NULL
    UNION ALL
    SELECT *, bool_and(keep) OVER () FROM (
        SELECT user_id, movie_id, rating, ts,
               count(*) OVER by_user >= 10 AND max(rating) OVER by_user - min(rating) OVER by_user > 1
               AND count(*) OVER (PARTITION BY movie_id) >= 10 AS keep
        FROM passes WHERE passes.keep AND NOT stable WINDOW by_user AS (PARTITION BY user_id)))
SELECT user_id, movie_id, rating, ts FROM passes WHERE stable"""
