"""Model evaluation queries: accuracy, error analysis and uncertainty estimates."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.models import evaluation, leave_one_out
from ratewright.models.additive import ALL_MODELS, BASELINE_MODEL, FINAL_MODEL
from ratewright.models.resampling import backtest_by_year, cross_validate
from ratewright.operators.cohorts import filter_informative_users
from ratewright.operators.holdout import split_holdout
from ratewright.queries import sql
from ratewright.sources.tables import read_table, read_tables

_EVERY_MODEL_SQL = sql.comparison({model: model for model in ALL_MODELS})


def compare_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all fifteen additive models on the test set, after moving cold-start rows into training."""
    ratings, movies, test = read_tables(
        spark, data_dir, "ratings", "movies", "test_ratings"
    )
    return evaluation.compare_after_repair(ratings, test, movies)


COMPARE_ALL_MODELS_SQL = f"""WITH {sql.FLAGGED_TEST_RATINGS},
training AS (
    SELECT * FROM ratings UNION ALL SELECT user_id, movie_id, rating, ts FROM marked_tests WHERE NOT known),
validation AS (SELECT * FROM marked_tests WHERE known), {sql.MODELS}
{_EVERY_MODEL_SQL}"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings, fit all fifteen additive models and rank them by validation RMSE, best first."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return evaluation.rank_models(
        evaluation.compare_after_repair(*split_holdout(ratings), movies)
    )


MODEL_LEADERBOARD_SQL = f"""WITH {sql.LOG_HOLDOUT}, {sql.REPAIRED}, {sql.MODELS}
SELECT *, CAST(row_number() OVER (ORDER BY rmse NULLS LAST, model) AS INTEGER) AS place FROM ({_EVERY_MODEL_SQL})"""


def leave_one_out_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare in-sample and leave-one-out RMSE for the movie, user and user-genre models over all ratings."""
    return leave_one_out.evaluate_leave_one_out(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


_BOTH_PREDICTIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, count(*) AS n, count(*) - count(left_out) AS n_missing,
           {sql.rmse("left_out")} AS rmse_left_out, {sql.rmse("IF(left_out IS NULL, NULL, fitted)")} AS rmse_fitted
    FROM rated JOIN (
        SELECT user_id, movie_id, max({sql.prediction(model)}) FILTER (k > 0) AS left_out,
               max({sql.prediction(model)}) FILTER (k = 0) AS fitted
        FROM pair_terms GROUP BY ALL) USING (user_id, movie_id)"""
    for model in leave_one_out.MODELS
)

LEAVE_ONE_OUT_ERRORS_SQL = f"""{sql.WITH_LOG}, {sql.PAIR_TERMS}
SELECT *, rmse_left_out - rmse_fitted AS optimism FROM ({_BOTH_PREDICTIONS_SQL})"""


def error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final model's RMSE and bias per genre tag."""
    return evaluation.errors_by_tag(
        *read_tables(spark, data_dir, "ratings", "test_ratings", "movies")
    )


ERROR_BY_GENRE_SQL = f"""{sql.WITH_LOG}
SELECT genre, count(*) AS n, {sql.rmse("final")} AS rmse, avg(final - rating) AS bias
FROM scored JOIN movie_tags USING (movie_id) WHERE final - rating IS NOT NULL GROUP BY genre"""


def error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the RMSE of the final model and the movie mean for users with no, low, medium and high activity."""
    return evaluation.errors_by_activity(
        *read_tables(spark, data_dir, "ratings", "test_ratings", "movies")
    )


ERROR_BY_USER_ACTIVITY_SQL = f"""{sql.WITH_LOG}
SELECT {sql.activity_band("user_n")} AS band, count(*) AS n,
       {sql.rmse("final")} AS rmse_final, {sql.rmse("mu + b_movie")} AS rmse_movie
FROM scored WHERE final - rating IS NOT NULL GROUP BY band"""


def prediction_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw predictions outside [0, 5] and compare the RMSE of raw, capped and clamped predictions."""
    tables = read_tables(spark, data_dir, "ratings", "test_ratings", "movies")
    return evaluation.audit_range(
        *tables, {BASELINE_MODEL: BASELINE_MODEL, "final": FINAL_MODEL}
    )


_RANGE_FINDINGS_SQL = f"""count(raw) AS n, count(*) FILTER (raw > 5 + 1e-9) AS n_above,
    count(*) FILTER (raw < -1e-9) AS n_below, {sql.rmse("raw")} AS rmse_raw,
    {sql.rmse("least(raw, 5)")} AS rmse_capped, {sql.rmse("greatest(least(raw, 5), 0)")} AS rmse_clamped"""

PREDICTION_RANGE_AUDIT_SQL = f"""{sql.WITH_LOG}
SELECT 'movie+user' AS model, {_RANGE_FINDINGS_SQL}
FROM (SELECT rating, mu + b_movie + b_user AS raw FROM terms) WHERE raw - rating IS NOT NULL
UNION ALL SELECT 'final', {_RANGE_FINDINGS_SQL}
FROM (SELECT rating, mu + b_movie + b_taste_mean AS raw FROM terms) WHERE raw - rating IS NOT NULL"""


def pruning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the movie+user model fitted with and without inactive and low-variance users."""
    ratings, test = read_tables(spark, data_dir, "ratings", "test_ratings")
    return evaluation.compare_training_datasets(
        {"all": ratings, "pruned": filter_informative_users(ratings)}, test
    )


PRUNING_IMPACT_SQL = f"""{sql.WITH_LOG},
refitted AS (
    SELECT rating, baseline, {sql.capped("m.mean + u.mean - (SELECT avg(rating) FROM pruned)")} AS pred
    FROM scored
    LEFT JOIN (SELECT movie_id, avg(rating) AS mean FROM pruned GROUP BY movie_id) m USING (movie_id)
    LEFT JOIN (SELECT user_id, avg(rating) AS mean FROM pruned GROUP BY user_id) u USING (user_id)
    WHERE rating IS NOT NULL)
SELECT 'all' AS training_set, (SELECT count(*) FROM rated) AS n_train, count(*) - count(baseline) AS n_missing,
       count(pred) AS n_common, {sql.rmse("CASE WHEN pred IS NOT NULL THEN baseline END")} AS rmse
FROM refitted
UNION ALL SELECT 'pruned', (SELECT count(*) FROM pruned), count(*) - count(pred), count(pred), {sql.rmse("pred")}
FROM refitted"""


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the movie+user model with the final model using 10-fold cross-validation."""
    return cross_validate(*read_tables(spark, data_dir, "ratings", "movies"))


CROSS_VALIDATE_MODELS_SQL = f"""{sql.WITH_LOG},
folded AS (SELECT *, CAST(CAST('0x' || left({sql.PAIR_HASH}, 8) AS BIGINT) % 10 AS INTEGER) AS fold FROM rated),
rest AS (SELECT k AS fold, user_id, movie_id, rating FROM folded, range(10) folds(k) WHERE folded.fold <> k),
tastes AS (
    SELECT user_id, movie_id, avg(mean) AS mean
    FROM (SELECT DISTINCT fold, user_id, movie_id FROM folded) JOIN movie_tags USING (movie_id)
    JOIN (SELECT fold, user_id, genre, avg(rating) AS mean FROM rest JOIN movie_tags USING (movie_id) GROUP BY ALL)
    USING (fold, user_id, genre) GROUP BY user_id, movie_id),
predicted AS (
    SELECT fold, rating, {sql.capped("m.mean + u.mean - mu")} AS baseline,
           CASE WHEN u.mean IS NOT NULL THEN {sql.capped("m.mean + coalesce(t.mean - mu, 0)")} END AS final
    FROM folded
    LEFT JOIN (SELECT fold, avg(rating) AS mu FROM rest GROUP BY fold) USING (fold)
    LEFT JOIN (SELECT fold, movie_id, avg(rating) AS mean FROM rest GROUP BY ALL) m USING (fold, movie_id)
    LEFT JOIN (SELECT fold, user_id, avg(rating) AS mean FROM rest GROUP BY ALL) u USING (fold, user_id)
    LEFT JOIN tastes t USING (user_id, movie_id))
SELECT fold, count(*) AS n, count(baseline) AS n_scored,
       {sql.rmse("baseline")} AS rmse_movie_user, {sql.rmse("final")} AS rmse_final
FROM predicted GROUP BY fold"""


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest by predicting each year's ratings from earlier years only, as a production model would."""
    return backtest_by_year(read_table(spark, data_dir, "ratings"))


YEARLY_BACKTEST_SQL = f"""{sql.WITH_LOG},
earlier AS (
    SELECT years.review_yr, user_id, movie_id, rating
    FROM (SELECT DISTINCT review_yr FROM rated) years JOIN rated ON rated.review_yr < years.review_yr),
predicted AS (
    SELECT review_yr, n_train, rating, {sql.capped("m.mean + u.mean - mu")} AS pred
    FROM rated
    LEFT JOIN (SELECT review_yr, count(*) AS n_train, avg(rating) AS mu FROM earlier GROUP BY ALL) USING (review_yr)
    LEFT JOIN (SELECT review_yr, movie_id, avg(rating) AS mean FROM earlier GROUP BY ALL) m USING (review_yr, movie_id)
    LEFT JOIN (SELECT review_yr, user_id, avg(rating) AS mean FROM earlier GROUP BY ALL) u USING (review_yr, user_id)
    WHERE ts IS NOT NULL)
SELECT review_yr, coalesce(max(n_train), 0) AS n_train, count(*) AS n, count(pred) AS n_scored,
       {sql.rmse("pred")} AS rmse
FROM predicted GROUP BY review_yr"""


def rmse_gain_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate standard errors for the two best models' RMSEs and their difference, to assess significance."""
    return evaluation.estimate_gain_uncertainty(
        *read_tables(spark, data_dir, "ratings", "test_ratings", "movies")
    )


RMSE_GAIN_UNCERTAINTY_SQL = f"""{sql.WITH_LOG},
errors AS (
    SELECT pow(baseline - rating, 2) AS a, pow(final - rating, 2) AS b
    FROM scored WHERE baseline - rating IS NOT NULL),
influences AS (
    SELECT sqrt(avg(a) OVER ()) AS rmse_a, sqrt(avg(b) OVER ()) AS rmse_b,
           coalesce(a / nullif(2 * rmse_a, 0), 0) AS z_a, coalesce(b / nullif(2 * rmse_b, 0), 0) AS z_b
    FROM errors)
SELECT measure, count(*) AS n, max(estimate) AS estimate, coalesce(stddev_samp(z), 0) / sqrt(count(*)) AS std_error
FROM (SELECT 'movie+user' AS measure, rmse_a AS estimate, z_a AS z FROM influences
      UNION ALL SELECT 'final', rmse_b, z_b FROM influences
      UNION ALL SELECT 'gain', rmse_a - rmse_b, z_a - z_b FROM influences)
GROUP BY measure"""


def tune_effect_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate six shrinkage penalties for the final model's low-support effects, and flag the best one."""
    return evaluation.tune_shrinkage(
        *read_tables(spark, data_dir, "ratings", "test_ratings", "movies")
    )


TUNE_EFFECT_SHRINKAGE_SQL = f"""{sql.WITH_LOG},
penalties AS (SELECT unnest([0, 1, 2, 5, 10, 20]) AS penalty),
tastes AS (
    SELECT user_id, movie_id, penalty, avg(effect * n / (n + penalty)) AS taste
    FROM pair_tastes, penalties GROUP BY ALL),
errors AS (
    SELECT penalty, count(*) AS n,
           {sql.rmse("least(mu + b_movie * movie_n / (movie_n + penalty) + coalesce(taste, 0), 5)")} AS rmse
    FROM (SELECT * FROM terms, penalties) LEFT JOIN tastes USING (user_id, movie_id, penalty)
    WHERE b_movie - rating IS NOT NULL GROUP BY penalty)
SELECT *, row_number() OVER (ORDER BY rmse, penalty) = 1 AS is_best FROM errors"""
