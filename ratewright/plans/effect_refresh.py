"""Incrementally update movie and user effects from event batches, without reprocessing the history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ratewright.models.effects import totals_to_effects, compute_pooled_mean
from ratewright.operators.reshape import stack
from ratewright.operators.tallies import merge_tallies, rated, to_unit_stats
from ratewright.storage.batch_tables import HISTORY_BATCH_ID, MergeTable
from ratewright.storage.scratch import materialize, scratch_scope


class EffectStore:
    """Persisted rating stats per movie and user, along with the ids of the events already processed.

    The state holds counts and sums rather than effects because each new rating changes the global mean, and with
    it every effect. Processed event ids are a third `kind` of row in the same table, so both update atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "kind string, entity_id bigint, n bigint, total double"
        self._state = MergeTable(
            spark, path, schema, ["kind", "entity_id"], merge_tallies
        )

    def load_history(self, ratings: DataFrame) -> None:
        """Initialize the store from the rating log. If it is already initialized, the log is not read."""
        self._state.add(
            HISTORY_BATCH_ID, _unit_stats_by_entity(ratings, "movie", "user")
        )

    def apply(self, events: DataFrame) -> None:
        """Add unprocessed events to the stats. If there are none, nothing is written.

        Deduplication is by event id, so batches may be replayed, overlap, grow or be split differently on restart.
        """
        last_batch_id = self._state.last_batch()
        if last_batch_id < HISTORY_BATCH_ID:
            raise ValueError("the history must be loaded before any events")
        processed_events = (
            self._state.stored_rows()
            .filter("kind = 'event'")
            .select(col("entity_id").alias("event_id"))
        )
        with scratch_scope():
            new_events = materialize(filter_new_events(events, processed_events))
            if not new_events.isEmpty():
                self._state.add(
                    last_batch_id + 1,
                    _unit_stats_by_entity(new_events, "movie", "user", "event"),
                )

    def effects(self) -> DataFrame:
        """Return `kind`, `entity_id`, `n` and `effect`, matching a full refit on all ratings processed so far."""
        mu = compute_pooled_mean(self._state.stored_rows().filter("kind = 'movie'"))
        return totals_to_effects(
            self._state.read().filter(col("kind").isin("movie", "user")), mu
        )


def refresh_effects(
    history: DataFrame, batches: Sequence[DataFrame], path: str
) -> DataFrame:
    """Apply any unprocessed history and batches to the store at `path`, and return its effects."""
    store = EffectStore(history.sparkSession, path)
    store.load_history(history)
    for events in batches:
        store.apply(events)
    return store.effects()


def filter_new_events(events: DataFrame, processed_events: DataFrame) -> DataFrame:
    """Return the rated events that are not in `processed_events`, deduplicated by `event_id`."""
    deduplicated = (
        rated(events)
        .select("event_id", "user_id", "movie_id", "rating")
        .dropDuplicates(["event_id"])
    )
    # Event ids increase over time and are stored sorted, so this range filter lets the scan skip most processed ids.
    min_id, max_id = events.agg(F.min("event_id"), F.max("event_id")).first()
    return deduplicated.join(
        processed_events.filter(col("event_id").between(lit(min_id), lit(max_id))),
        "event_id",
        "left_anti",
    )


def split_by_received_time(feed: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a feed into `n_batches` batches that cover equal ranges of `received_ts`."""
    min_ts, max_ts = feed.agg(F.min("received_ts"), F.max("received_ts")).first()
    if min_ts is None:
        return []
    span = (max_ts - min_ts) // n_batches + 1
    starts = [min_ts + index * span for index in range(n_batches)]
    return [
        feed.filter(col("received_ts").between(start, start + span - 1))
        for start in starts
    ]


def _unit_stats_by_entity(ratings: DataFrame, *kinds: str) -> DataFrame:
    return to_unit_stats(
        ratings, stack({kind: [f"{kind}_id"] for kind in kinds}, "kind", "entity_id")
    )
