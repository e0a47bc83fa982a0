"""A materialized table updated from a stream of rating events with exactly-once semantics."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ratewright.storage.batch_tables import HISTORY_BATCH_ID, AppendTable
from ratewright.storage.scratch import scratch_scope

# Duplicates can arrive arbitrarily late, so a watermark cannot evict seen IDs. Use RocksDB to keep the state on disk.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LiveTable:
    """A table that is updated incrementally by a streaming query.

    `changes` transforms a micro-batch of events into rows for `table`, and `present` derives the result on read.
    Writes are idempotent by batch ID, so a micro-batch that Spark replays after a restart is ignored.
    `deduplicate` drops redelivered events first; it can be disabled when duplicates do not affect the result.
    """

    table: AppendTable
    checkpoint: str
    changes: Transform
    present: Transform | None = None
    deduplicate: bool = True

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval`. Without an interval, process all available events and stop."""
        if self.deduplicate:
            events = deduplicate_events(events)
        with _with_default_config(events.sparkSession, STATE_STORE_CONFIG):
            writer = events.writeStream.outputMode("update").foreachBatch(self._store)
            return start_query(writer, self.checkpoint, interval)

    def catch_up(self, events: DataFrame) -> DataFrame:
        """Process all events that have arrived since the last run and return the result."""
        self.start(events).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        stored_df = self.table.read()
        return self.present(stored_df) if self.present else stored_df

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Force evaluation even for a replayed batch, or its event IDs would be missing from the state store.
            batch_df.count()
            with scratch_scope():
                self.table.add(HISTORY_BATCH_ID + 1 + batch_id, self.changes(batch_df))
        finally:
            batch_df.unpersist()


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate a stream by `event_id`, keeping the first occurrence. Requires the update output mode.

    Streaming `dropDuplicates` has no map-side combine, so a burst of redeliveries would all go to one task.
    An aggregation avoids this skew. An event is new if its earliest and latest batch timestamps are equal.
    """
    first_exprs = [
        first(name).alias(name) for name in events.columns if name != "event_id"
    ]
    return (
        events.withColumn("_batch_time", current_timestamp())
        .groupBy("event_id")
        .agg(
            *first_exprs,
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
        )
        .filter("_is_new")
        .select(events.columns)
    )


def start_query(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that resumes from `checkpoint`, triggering every `interval` or with `availableNow` if unset."""
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint).start()


@contextmanager
def _with_default_config(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session, so a query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
