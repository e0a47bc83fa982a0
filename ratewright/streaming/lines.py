"""Streaming ingestion of raw rating lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratewright.plans.ingest import Ingested, clear_parsed_text
from ratewright.sources.lines import parse_ratings
from ratewright.sources.tables import LINES_SCHEMA, RATINGS_SCHEMA
from ratewright.streaming.live_table import start_query


def start_line_ingest(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append parsed ratings to the `status=ok` partition and invalid lines, with raw text, to `status=malformed`.

    Spark's file sink commits both partitions of a batch atomically, so a restart causes no data loss or duplicates.
    """
    parsed_df = clear_parsed_text(parse_ratings(lines))
    writer = (
        parsed_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", f"{folder}/table")
    )
    return start_query(writer, f"{folder}/checkpoint", interval)


def read_ingested_lines(spark: SparkSession, folder: str) -> Ingested:
    """Read the parsed ratings and quarantined lines as of the last committed batch."""
    stored_df = spark.read.schema(
        f"{LINES_SCHEMA}, {RATINGS_SCHEMA}, status string"
    ).parquet(f"{folder}/table")
    return Ingested.of(stored_df)
