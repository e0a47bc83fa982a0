"""Streaming jobs that write to scratch storage and stop once all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.queries import sql
from ratewright.sources.tables import read_table, read_tables, stream_table
from ratewright.storage.scratch import new_scratch_path
from ratewright.streaming import feed
from ratewright.streaming.lines import read_ingested_lines, start_line_ingest


def stream_ingest_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw rating lines into a typed table, quarantining invalid lines, and return the table."""
    out_dir = new_scratch_path(spark, "rating-lines")
    start_line_ingest(
        stream_table(spark, data_dir, "rating_lines"), out_dir
    ).awaitTermination()
    return read_ingested_lines(spark, out_dir).records


STREAM_INGEST_RATING_LINES_SQL = (
    f"WITH {sql.PARSED_RATINGS} SELECT * FROM parsed_ratings"
)


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and maintain the latest rating per user and movie."""
    job = feed.current_ratings(spark, new_scratch_path(spark, "current-ratings"))
    return job.catch_up(stream_table(spark, data_dir, "rating_feed"))


STREAM_CURRENT_RATINGS_SQL = f"""{sql.WITH_FEED}
SELECT user_id, movie_id, event_id, rating, ts FROM rated
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, event_id DESC) = 1"""


def stream_movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and maintain the rating count, mean and effect per movie."""
    job = feed.movie_effects(spark, new_scratch_path(spark, "movie-effects"))
    return job.catch_up(stream_table(spark, data_dir, "rating_feed"))


STREAM_MOVIE_EFFECTS_SQL = f"""{sql.WITH_FEED}
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating, avg(rating) - (SELECT avg(rating) FROM rated) AS effect
FROM rated GROUP BY movie_id"""


def stream_user_genre_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and maintain the rating count and mean per user and genre."""
    job = feed.user_tag_means(
        read_table(spark, data_dir, "movies"), new_scratch_path(spark, "user-tags")
    )
    return job.catch_up(stream_table(spark, data_dir, "rating_feed"))


STREAM_USER_GENRE_MEANS_SQL = f"""{sql.WITH_FEED}
SELECT user_id, genre, count(*) AS n, avg(rating) AS mean_rating FROM tagged GROUP BY user_id, genre"""


def stream_score_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and score each event with the final model, fitted on the rating log."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    job = feed.event_predictions(
        ratings, movies, new_scratch_path(spark, "event-predictions")
    )
    return job.catch_up(stream_table(spark, data_dir, "rating_feed"))


STREAM_SCORE_RATINGS_SQL = f"{sql.WITH_SCORED_FEED} SELECT event_id, user_id, movie_id, final AS pred FROM scored"


def stream_daily_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and track the daily RMSE and cold-start count of the baseline (movie + user) model."""
    job = feed.daily_error(
        read_table(spark, data_dir, "ratings"), new_scratch_path(spark, "daily-error")
    )
    return job.catch_up(stream_table(spark, data_dir, "rating_feed"))


STREAM_DAILY_ERROR_SQL = f"""{sql.WITH_SCORED_FEED}
SELECT DATE '1970-01-01' + CAST(received_ts // 86400 AS INTEGER) AS received_day, count(*) AS n,
       count(*) - count(baseline) AS n_missing, {sql.rmse("baseline")} AS rmse_scored
FROM scored WHERE rating IS NOT NULL GROUP BY received_day"""


def stream_weekly_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and maintain the rating count and mean per genre and event-time week, including late events."""
    job = feed.weekly_tag_means(
        read_table(spark, data_dir, "movies"), new_scratch_path(spark, "weekly-tags")
    )
    return job.catch_up(stream_table(spark, data_dir, "rating_feed"))


STREAM_WEEKLY_GENRE_STATS_SQL = f"""{sql.WITH_FEED}
SELECT CAST(date_trunc('week', make_timestamp(ts * 1000000)) AS DATE) AS week_start, genre,
       count(*) AS n, avg(rating) AS mean_rating
FROM tagged WHERE ts IS NOT NULL GROUP BY week_start, genre"""


def stream_user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise each user's `is_active` and `is_low_range` flags from the rating log and update them from the feed."""
    job = feed.user_cohorts(
        read_table(spark, data_dir, "ratings"), new_scratch_path(spark, "user-cohorts")
    )
    return job.catch_up(stream_table(spark, data_dir, "rating_feed"))


STREAM_USER_COHORTS_SQL = f"""{sql.WITH_LOG_AND_FEED}
SELECT user_id, n, max_rating - min_rating AS rating_range, is_active, is_low_range FROM users"""
