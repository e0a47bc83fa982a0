"""Schemas and readers for the input tables, each a Parquet file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.storage.files import HadoopPath

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"
MOVIES_SCHEMA = "movie_id bigint, title string, genres string"
LINES_SCHEMA = "line_id bigint, line string"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "test_ratings": f"test_id bigint, {RATINGS_SCHEMA}",
    "rating_feed": f"event_id bigint, {RATINGS_SCHEMA}, received_ts bigint",
    "rating_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "export_lines": LINES_SCHEMA,
}

MAX_BYTES_PER_BATCH = 8 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Read a table as a file stream, with at most `max_bytes` (but at least one file) per micro-batch."""
    path = f"{data_dir}/{name}.parquet"
    if HadoopPath(spark, path).is_file():
        # The file source requires a directory or glob, so use a glob that matches only this file.
        path = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(path)
    )
