"""Multi-step batch jobs that write to scratch storage. Call `ratewright.plans` directly to persist their outputs."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.models.additive import ALL_MODELS, FINAL_MODEL
from ratewright.plans.current_ratings import upsert_ratings
from ratewright.plans.drift import report_drift, store_profile
from ratewright.plans.effect_refresh import split_by_received_time, refresh_effects
from ratewright.plans.intervals import predict_with_intervals
from ratewright.plans.model_refresh import refresh_and_score
from ratewright.plans.model_revision import revise_and_score
from ratewright.plans.neighbourhood import try_neighbourhoods
from ratewright.plans.point_in_time import store_training_table
from ratewright.plans.predictions import (
    score_and_export,
    train_and_export,
    train_and_store,
)
from ratewright.plans.pruning import prune_and_check
from ratewright.plans.report import REPORT_MODELS, build_report
from ratewright.plans.selection import select_and_publish
from ratewright.plans.study import reconcile_input_lines, study_export, study_raw_files
from ratewright.plans.submission import prepare_submission
from ratewright.queries import sql
from ratewright.queries.evaluation import MODEL_LEADERBOARD_SQL
from ratewright.queries.ingest import LOAD_CSV_EXPORT_SQL
from ratewright.sources.tables import read_table, read_tables
from ratewright.storage.scratch import new_scratch_path

REFRESH_BATCHES = 2


def prepare_submission_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw files into training and validation sets, write both, and return the submission template."""
    raw_tables = read_tables(spark, data_dir, "rating_lines", "movie_lines")
    return prepare_submission(
        *raw_tables, new_scratch_path(spark, "submission")
    ).submission


PREPARE_SUBMISSION_SET_SQL = f"""{sql.WITH_RAW_FILES}
SELECT user_id, movie_id, CAST(NULL AS DOUBLE) AS rating FROM validation"""


def train_and_export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the final model on the raw files, and return the exported predictions for the validation set."""
    raw_tables = read_tables(spark, data_dir, "rating_lines", "movie_lines")
    return train_and_export(
        *raw_tables, new_scratch_path(spark, "predictions")
    ).predictions


TRAIN_AND_EXPORT_PREDICTIONS_SQL = f"""{sql.WITH_RAW_FILES}
SELECT user_id, movie_id, ts, title, genres, final AS pred FROM scored"""


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all report tables from the raw files, and return the leaderboard of nine models."""
    raw_tables = read_tables(spark, data_dir, "rating_lines", "movie_lines")
    return build_report(*raw_tables, new_scratch_path(spark, "report"))["leaderboard"]


ANALYSIS_REPORT_SQL = f"""{sql.WITH_RAW_FILES}
SELECT model, n_missing, rmse_scored, rmse,
       CAST(row_number() OVER (ORDER BY rmse NULLS LAST, model) AS INTEGER) AS place
FROM ({sql.comparison(REPORT_MODELS)})"""


def study_from_stored_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw files once, build the report and predictions from the saved split, and return summary metrics."""
    raw_tables = read_tables(spark, data_dir, "rating_lines", "movie_lines")
    return study_raw_files(*raw_tables, new_scratch_path(spark, "study")).report[
        "headline_numbers"
    ]


STUDY_FROM_STORED_SPLIT_SQL = f"""WITH both_sets AS MATERIALIZED ({sql.WITH_RAW_FILES}
    SELECT 'training' AS split, * FROM training UNION ALL SELECT 'validation', * FROM validation),
{sql.PARSED_MOVIES}, movies AS (SELECT movie_id, title, genres FROM parsed_movies WHERE is_first),
training AS (SELECT * FROM both_sets WHERE split = 'training'), validation AS (SELECT * FROM both_sets), {sql.MODELS}
SELECT split, count(rating) AS n, avg(rating) AS mean_rating, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, count(DISTINCT genres) AS n_genre_combinations,
       first(genres ORDER BY length(genres) DESC NULLS LAST, genres) AS longest_genres,
       min(release_yr) AS first_release_yr, max(release_yr) AS last_release_yr, {sql.rmse("final")} AS rmse_final
FROM unnest(['training', 'validation']) names(split) LEFT JOIN scored USING (split) GROUP BY split"""


def study_from_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the split, report and predictions for a CSV export, and return the status of each input line."""
    return reconcile_input_lines(
        *study_export(
            read_table(spark, data_dir, "export_lines"),
            new_scratch_path(spark, "study"),
        )
    )


STUDY_FROM_CSV_EXPORT_SQL = f"""WITH loaded AS MATERIALIZED ({LOAD_CSV_EXPORT_SQL}),
usable AS (
    SELECT * EXCLUDE (status) FROM loaded WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    AND rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) AND coalesce(ts, 0) <= 9999999999),
{sql.holdout("usable", "line_id")}, {sql.REPAIRED},
own_tags AS (
    SELECT DISTINCT * FROM (
        SELECT line_id, user_id, rating, is_validation, unnest(string_split(genres, '|')) AS genre FROM repaired)
    WHERE genre <> ''),
tastes AS (
    SELECT user_id, genre, avg(rating) - (SELECT avg(rating) FROM training) AS effect
    FROM own_tags WHERE NOT is_validation GROUP BY user_id, genre),
taste_terms AS (SELECT line_id, avg(effect) AS taste FROM own_tags JOIN tastes USING (user_id, genre) GROUP BY line_id),
used AS (
    SELECT line_id, CASE WHEN is_validation THEN 'validation' ELSE 'training' END AS status, user_id, movie_id, rating,
           CASE WHEN is_validation THEN least(mean + coalesce(taste, 0), 5) END AS pred
    FROM repaired LEFT JOIN taste_terms USING (line_id)
    JOIN (SELECT movie_id, avg(rating) AS mean FROM training GROUP BY movie_id) USING (movie_id))
SELECT * FROM used UNION ALL BY NAME
SELECT line_id, CASE WHEN status = 'header' THEN status ELSE 'rejected' END AS status
FROM loaded ANTI JOIN used USING (line_id)"""


def select_and_publish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best additive model on a holdout set, refit and save it, and return its test predictions."""
    tables = read_tables(spark, data_dir, "ratings", "movies", "test_ratings")
    selection = select_and_publish(*tables, new_scratch_path(spark, "selection"))
    return selection.predictions.select("test_id", "model", "validation_rmse", "pred")


SELECT_AND_PUBLISH_MODEL_SQL = f"""
SELECT test_id, model, rmse AS validation_rmse,
       CASE model {" ".join(f"WHEN '{model}' THEN {sql.prediction(model)}" for model in ALL_MODELS)} END AS pred
FROM ({sql.WITH_LOG} SELECT * FROM terms),
     (SELECT model, rmse FROM ({MODEL_LEADERBOARD_SQL}) WHERE n > 0 OR model = 'mean'
      ORDER BY round(rmse, 9) NULLS LAST, model LIMIT 1)"""


def prune_users_and_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ratings without inactive and low-range users, and return the test users missing from the result."""
    return prune_and_check(
        *read_tables(spark, data_dir, "ratings", "test_ratings"),
        new_scratch_path(spark, "pruned"),
    )


PRUNE_USERS_AND_CHECK_SQL = f"""{sql.WITH_LOG}
SELECT user_id, count(*) AS n_test, coalesce(any_value(n), 0) AS n_before
FROM test_ratings LEFT JOIN users USING (user_id)
WHERE rating IS NOT NULL AND user_id NOT IN (SELECT user_id FROM pruned) GROUP BY user_id"""


def score_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the final model, reload it to score the test set, and return the exported predictions."""
    ratings, movies, test_ratings = read_tables(
        spark, data_dir, "ratings", "movies", "test_ratings"
    )
    model_dir = new_scratch_path(spark, "model")
    train_and_store(ratings, movies, model_dir)
    return score_and_export(
        test_ratings, movies, model_dir, new_scratch_path(spark, "predictions")
    )


SCORE_FROM_SAVED_MODEL_SQL = f"""{sql.WITH_LOG}
SELECT test_id, user_id, movie_id, ts, title, genres, final AS pred FROM scored"""


def upsert_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating log into a current-ratings table, upsert the feed into it, and return the table."""
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    path = new_scratch_path(spark, "current-ratings")
    upsert_ratings(ratings, path)
    return upsert_ratings(feed, path).drop("event_id")


UPSERT_RATING_FEED_SQL = """
SELECT user_id, movie_id, rating, ts FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM rating_feed)
WHERE rating IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1"""


def refresh_effects_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit movie and user effects on the rating log, update them with each feed batch, and return the final effects."""
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    return refresh_effects(
        ratings,
        split_by_received_time(feed, REFRESH_BATCHES),
        new_scratch_path(spark, "effects"),
    )


REFRESH_EFFECTS_INCREMENTALLY_SQL = f"""{sql.WITH_LOG_AND_FEED}
SELECT 'movie' AS kind, movie_id AS entity_id, n, effect FROM movie_effects
UNION ALL SELECT 'user', * FROM user_effects"""


def refresh_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the final model, update its genre preference maps with each feed batch, and score the test set."""
    tables = read_tables(
        spark, data_dir, "ratings", "rating_feed", "movies", "test_ratings"
    )
    return refresh_and_score(
        *tables, new_scratch_path(spark, "refreshed"), REFRESH_BATCHES
    )


REFRESH_FINAL_MODEL_SQL = f"{sql.WITH_LOG_AND_FEED} SELECT test_id, user_id, movie_id, ts, final AS pred FROM scored"


def revise_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the final model on the current ratings, update it with feed upserts, and score the test set."""
    tables = read_tables(
        spark, data_dir, "ratings", "rating_feed", "movies", "test_ratings"
    )
    return revise_and_score(
        *tables, new_scratch_path(spark, "revised"), REFRESH_BATCHES
    )


REVISE_FINAL_MODEL_SQL = f"""WITH training AS ({UPSERT_RATING_FEED_SQL}),
validation AS (SELECT * FROM test_ratings), {sql.MODELS}
SELECT test_id, user_id, movie_id, ts, final AS pred FROM scored"""


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each rating with point-in-time model terms and a prediction based only on earlier ratings."""
    tables = read_tables(spark, data_dir, "ratings", "movies")
    return store_training_table(*tables, new_scratch_path(spark, "point-in-time")).rows


_EARLIER = "ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

POINT_IN_TIME_TRAINING_SET_SQL = f"""{sql.WITH_LOG},
dated AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, user_id, movie_id, rating, ts, avg(rating) OVER ({_EARLIER}) AS mu,
           count(*) OVER of_movie AS movie_n, avg(rating) OVER of_movie AS movie_mean,
           count(*) OVER of_user AS user_n, avg(rating) OVER of_user AS user_mean
    FROM rated WHERE ts IS NOT NULL
    WINDOW of_movie AS (PARTITION BY movie_id {_EARLIER}), of_user AS (PARTITION BY user_id {_EARLIER})),
tastes AS (
    SELECT row_id, avg(effect) AS effect FROM (
        SELECT row_id, avg(rating) OVER (PARTITION BY user_id, genre {_EARLIER}) - mu AS effect
        FROM dated JOIN movie_tags USING (movie_id))
    GROUP BY row_id)
SELECT * EXCLUDE (row_id, effect), coalesce(effect, 0) AS taste, {sql.capped("movie_mean + taste")} AS pred
FROM dated LEFT JOIN tastes USING (row_id)"""


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a baseline profile of the rating log, and return the feed's weekly drift from it on four dimensions."""
    ratings, movies, feed = read_tables(
        spark, data_dir, "ratings", "movies", "rating_feed"
    )
    out_dir = new_scratch_path(spark, "drift")
    store_profile(ratings, movies, out_dir)
    return report_drift(feed, movies, out_dir).weekly


_CLASSES = """
    SELECT *, 'rating' AS dimension, CAST(rating AS VARCHAR) AS label FROM rated
    UNION ALL SELECT *, 'movie', CAST(movie_id AS VARCHAR) FROM rated
    UNION ALL SELECT *, 'age', coalesce(CAST(movie_age AS VARCHAR), 'unknown') FROM rated
    UNION ALL SELECT * EXCLUDE (genre), 'tag', genre FROM tagged"""

FEED_DRIFT_REPORT_SQL = f"""WITH history AS (
    {sql.WITH_LOG} SELECT dimension, label, count(*) AS n FROM ({_CLASSES}) GROUP BY ALL),
received AS (
    {sql.WITH_FEED}
    SELECT CAST(date_trunc('week', DATE '1970-01-01' + CAST(received_ts // 86400 AS INTEGER)) AS DATE) AS week_start,
           dimension, label, count(*) AS n
    FROM ({_CLASSES}) GROUP BY ALL),
weeks AS (SELECT DISTINCT week_start FROM received),
both_sides AS (
    SELECT week_start, dimension, label, sum(new) AS new, sum(old) AS old FROM (
        SELECT week_start, dimension, label, n AS new, 0 AS old FROM received
        UNION ALL SELECT week_start, dimension, label, 0, n FROM weeks, history
        UNION ALL SELECT week_start, 'tag', '', 0, 0 FROM weeks)
    GROUP BY ALL),
shares AS (
    SELECT *, new / nullif(sum(new) OVER cell, 0) AS p, old / nullif(sum(old) OVER cell, 0) AS q
    FROM both_sides WINDOW cell AS (PARTITION BY week_start, dimension))
SELECT week_start, dimension, CAST(sum(new) AS BIGINT) AS n,
       CAST(sum(CASE WHEN old = 0 THEN new ELSE 0 END) AS BIGINT) AS n_unseen,
       sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE p END
           + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE q END) / 2 AS divergence
FROM shares GROUP BY week_start, dimension"""


def neighbourhood_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with item-based collaborative filtering, and compare the result with the final model."""
    tables = read_tables(spark, data_dir, "ratings", "movies", "test_ratings")
    result = try_neighbourhoods(*tables, new_scratch_path(spark, "neighbourhood"))
    return result.predictions.select("test_id", "n_neighbours", "pred")


NEIGHBOURHOOD_PREDICTIONS_SQL = f"""{sql.WITH_LOG}, {sql.SIMILAR_PAIRS},
residuals AS (
    SELECT user_id, movie_id AS similar_movie_id, d - effect AS residual
    FROM deviations JOIN movie_effects USING (movie_id)),
neighbours AS (
    SELECT test_id, count(*) AS n, sum(similarity * residual) / sum(similarity) AS residual
    FROM test_ratings JOIN residuals USING (user_id) JOIN pairs USING (movie_id, similar_movie_id) GROUP BY test_id)
SELECT test_id, coalesce(n, 0) AS n_neighbours, {sql.capped("mu + b_movie + b_user + coalesce(residual, 0)")} AS pred
FROM terms LEFT JOIN neighbours USING (test_id)"""


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model's prediction and a 90% prediction interval for each test row."""
    tables = read_tables(spark, data_dir, "ratings", "movies", "test_ratings")
    result = predict_with_intervals(*tables, new_scratch_path(spark, "intervals"))
    return result.predictions.select(
        "test_id", "user_band", "movie_band", "pred", "low", "high"
    )


_BANDS_SQL = f"{sql.activity_band('user_n')} AS user_band, {sql.activity_band('movie_n')} AS movie_band"

PREDICTION_INTERVALS_SQL = f"""{sql.WITH_LOG}, {sql.PAIR_TERMS},
errors AS (
    SELECT {_BANDS_SQL}, floor((s / k - {sql.prediction(FINAL_MODEL)} + 1e-8) * 100) AS step
    FROM pair_terms WHERE k > 0 AND movie_n > 0),
margins AS (
    SELECT user_band, movie_band, steps[tail] / 100 AS below, (steps[-tail] + 1) / 100 AS above
    FROM (SELECT user_band, movie_band, list(step ORDER BY step) AS steps, (count(*) + 1) // 20 AS tail
          FROM errors GROUP BY user_band, movie_band)
    WHERE tail > 0)
SELECT test_id, user_band, movie_band, pred,
       CASE WHEN pred IS NOT NULL THEN least(greatest(coalesce(pred + below, 0.5), 0.5), 5) END AS low,
       CASE WHEN pred IS NOT NULL THEN least(greatest(coalesce(pred + above, 5), 0.5), 5) END AS high
FROM (SELECT test_id, {_BANDS_SQL}, final AS pred FROM scored) LEFT JOIN margins USING (user_band, movie_band)"""
