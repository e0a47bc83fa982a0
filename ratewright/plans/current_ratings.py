"""A persisted table of the latest rating for each user and movie."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratewright.operators.repeats import latest_rating
from ratewright.operators.tallies import rated
from ratewright.storage.batch_tables import MergeTable

_SCHEMA = "user_id bigint, movie_id bigint, event_id bigint, rating double, ts bigint"
_KEYS = ("user_id", "movie_id")


def current_ratings_table(spark: SparkSession, path: str) -> MergeTable:
    """Open the table at `path`. It keeps the latest rating per key, so a late event never overwrites a newer one."""
    return MergeTable(spark, path, _SCHEMA, _KEYS, latest_rating)


def as_changes(rows: DataFrame) -> DataFrame:
    """Project rated rows to the table schema. Rating log rows have no event id, so events win ties on `ts`."""
    event_id = col("event_id") if "event_id" in rows.columns else lit(None).cast("long")
    return rated(rows).select(*_KEYS, event_id.alias("event_id"), "rating", "ts")


def upsert_ratings(rows: DataFrame, path: str) -> DataFrame:
    """Upsert rows from a rating log or event feed by user and movie, and return the updated table.

    The upsert is idempotent, so an interrupted run is safe to retry.
    """
    table = current_ratings_table(rows.sparkSession, path)
    table.add(table.last_batch() + 1, as_changes(rows))
    return table.read()
