"""Streaming tables that are updated incrementally from the rating feed.

Each function opens a table in its own `folder` and resumes from its checkpoint after a restart. Late or
duplicate events are counted exactly once, so results do not depend on arrival order or batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from ratewright.functions.dates import utc_date, week_start
from ratewright.functions.metrics import squared_error
from ratewright.models.additive import BASELINE_MODEL, FINAL_MODEL, FittedEffects
from ratewright.models.effects import compute_pooled_mean
from ratewright.models.store import filter_model_to_batch, load_model
from ratewright.operators.cohorts import (
    flag_cohorts,
    merge_activity,
    rating_range,
    unit_activity,
)
from ratewright.operators.features import explode_tags
from ratewright.operators.tallies import (
    as_means,
    merge_tallies,
    rated,
    aggregate_ratings,
    to_unit_stats,
)
from ratewright.plans.current_ratings import as_changes, current_ratings_table
from ratewright.plans.predictions import train_and_store
from ratewright.storage.batch_tables import HISTORY_BATCH_ID, AppendTable, MergeTable
from ratewright.storage.versions import VersionedDirectory
from ratewright.streaming.live_table import LiveTable, Transform


def current_ratings(spark: SparkSession, folder: str) -> LiveTable:
    """Return a live table of the latest rating per user and movie."""
    table = current_ratings_table(spark, f"{folder}/table")
    return LiveTable(table, f"{folder}/checkpoint", as_changes, deduplicate=False)


def movie_effects(spark: SparkSession, folder: str) -> LiveTable:
    """Return a live table of the rating count, mean rating and effect per movie.

    The global mean is applied at read time, so effects never go stale.
    """

    def transform_batch(events: DataFrame) -> DataFrame:
        return to_unit_stats(events, "movie_id")

    def finalize(stats: DataFrame) -> DataFrame:
        return as_means(stats).withColumn(
            "effect", col("mean_rating") - compute_pooled_mean(stats)
        )

    return _create_live_aggregate_table(
        spark, folder, {"movie_id": "bigint"}, transform_batch, finalize
    )


def user_tag_means(movies: DataFrame, folder: str) -> LiveTable:
    """Return a live table of the rating count and mean rating per user and tag."""

    def transform_batch(events: DataFrame) -> DataFrame:
        return explode_tags(to_unit_stats(events, "user_id", "movie_id"), movies).drop(
            "movie_id"
        )

    return _create_live_aggregate_table(
        movies.sparkSession,
        folder,
        {"user_id": "bigint", "genre": "string"},
        transform_batch,
        as_means,
    )


def weekly_tag_means(movies: DataFrame, folder: str) -> LiveTable:
    """Return a live table of the rating count and mean rating per tag and event-time week.

    Weekly windows never close, so late events are always included.
    """

    def transform_batch(events: DataFrame) -> DataFrame:
        weekly_stats = aggregate_ratings(
            events.filter("ts IS NOT NULL"),
            week_start().alias("week_start"),
            "movie_id",
        )
        return explode_tags(weekly_stats, movies).drop("movie_id")

    return _create_live_aggregate_table(
        movies.sparkSession,
        folder,
        {"week_start": "date", "genre": "string"},
        transform_batch,
        as_means,
    )


def user_cohorts(history: DataFrame, folder: str) -> LiveTable:
    """Return a live table of the rating count, rating range and cohort flags per user.

    The table is backfilled from `history` once and then updated from the feed.
    """
    schema = "user_id bigint, n bigint, min_rating double, max_rating double"
    table = MergeTable(
        history.sparkSession, f"{folder}/table", schema, ["user_id"], merge_activity
    )
    table.add(HISTORY_BATCH_ID, unit_activity(history))

    def finalize(activity: DataFrame) -> DataFrame:
        flagged_df = flag_cohorts(activity).withColumn("rating_range", rating_range())
        return flagged_df.select(
            "user_id", "n", "rating_range", "is_active", "is_low_range"
        )

    return LiveTable(table, f"{folder}/checkpoint", unit_activity, finalize)


def event_predictions(history: DataFrame, movies: DataFrame, folder: str) -> LiveTable:
    """Return a live table of the final model's prediction per event. The model is not retrained on the feed."""
    effects = _load_or_fit_model(history, movies, FINAL_MODEL, f"{folder}/model")
    schema = "event_id bigint, user_id bigint, movie_id bigint, pred double"

    def transform_batch(events: DataFrame) -> DataFrame:
        pairs = events.select("event_id", "user_id", "movie_id")
        return filter_model_to_batch(effects, pairs).predict(pairs, FINAL_MODEL, movies)

    return LiveTable(
        AppendTable(history.sparkSession, f"{folder}/table", schema),
        f"{folder}/checkpoint",
        transform_batch,
    )


def daily_error(history: DataFrame, folder: str) -> LiveTable:
    """Return a live table of error metrics for the baseline (movie and user) model per day received.

    Each row holds the event count, the number of missing predictions and the RMSE over the scored events.
    """
    effects = _load_or_fit_model(history, None, BASELINE_MODEL, f"{folder}/model")
    schema = "received_day date, n bigint, n_missing bigint, squared_error double"

    def transform_batch(events: DataFrame) -> DataFrame:
        return (
            filter_model_to_batch(effects, events)
            .predict(rated(events), BASELINE_MODEL)
            .select(
                utc_date("received_ts").alias("received_day"),
                lit(1).cast("long").alias("n"),
                isnull("pred").cast("long").alias("n_missing"),
                squared_error("pred").alias("squared_error"),
            )
        )

    def sum_by_key(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in df.columns if name not in keys]
        )

    def finalize(sums: DataFrame) -> DataFrame:
        return sums.selectExpr(
            "received_day",
            "n",
            "n_missing",
            "sqrt(try_divide(squared_error, n - n_missing)) AS rmse_scored",
        )

    table = MergeTable(
        history.sparkSession, f"{folder}/table", schema, ["received_day"], sum_by_key
    )
    return LiveTable(table, f"{folder}/checkpoint", transform_batch, finalize)


def _create_live_aggregate_table(
    spark: SparkSession,
    folder: str,
    key_types: dict[str, str],
    changes: Transform,
    present: Transform,
) -> LiveTable:
    key_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in key_types.items()
    )
    table = MergeTable(
        spark,
        f"{folder}/table",
        f"{key_schema}, n bigint, total double",
        list(key_types),
        merge_tallies,
    )
    return LiveTable(table, f"{folder}/checkpoint", changes, present)


def _load_or_fit_model(
    history: DataFrame, movies: DataFrame | None, model_name: str, path: str
) -> FittedEffects:
    """Load the model, fitting and saving it on the first run only so a resumed stream scores with the same one."""
    if not VersionedDirectory(history.sparkSession, path).published():
        train_and_store(history, movies, path, model_name)
    return load_model(history.sparkSession, path)
