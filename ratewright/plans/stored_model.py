"""Base class for models that are persisted as aggregates and updated incrementally in batches.

A model is stored as per-movie aggregates and user profiles, so a batch writes one row per affected movie and user.
The tables cannot be updated atomically together, so each batch goes to a write-ahead log first. An interrupted
batch is replayed from that log before the model is used again.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ratewright.concurrency import run_concurrently
from ratewright.models.additive import FINAL_MODEL, fit_from_aggregates
from ratewright.models.store import filter_model_to_batch
from ratewright.operators.profiles import USER_PROFILE_SCHEMA, net_profiles
from ratewright.operators.tallies import TrainingStats, net_tallies
from ratewright.storage.batch_tables import HISTORY_BATCH_ID, AppendTable, MergeTable
from ratewright.storage.parquet import write_table
from ratewright.storage.scratch import materialize
from ratewright.storage.versions import VersionedDirectory

# Maps each model table to the function that computes its delta from a logged batch.
Updates = dict[MergeTable, Callable[[DataFrame], DataFrame]]

_MOVIE_STATS_SCHEMA = "movie_id bigint, n bigint, total double"


class StoredModel(ABC):
    """Persisted aggregates from which any additive model without time terms can be fitted."""

    def __init__(self, movies: DataFrame, path: str, log_schema: str, max_deltas: int):
        spark = movies.sparkSession
        self._movies = movies
        self._log = AppendTable(
            spark, f"{path}/log", f"{log_schema}, batch int", max_deltas
        )
        self._by_movie = MergeTable(
            spark,
            f"{path}/by_movie",
            _MOVIE_STATS_SCHEMA,
            ["movie_id"],
            net_tallies,
            max_deltas,
        )
        self._by_user = MergeTable(
            spark,
            f"{path}/by_user",
            USER_PROFILE_SCHEMA,
            ["user_id"],
            net_profiles,
            max_deltas,
        )

    @abstractmethod
    def load_history(self, ratings: DataFrame) -> None:
        """Initialize the model from historical ratings. If it is already initialized, the ratings are not read."""

    @abstractmethod
    def apply(self, events: DataFrame) -> None:
        """Apply new events idempotently. Batches may be replayed, overlap or have different boundaries."""

    @abstractmethod
    def _updates(self) -> Updates:
        """Return the tables that a batch updates, each with its delta function."""

    def tallies(self) -> TrainingStats:
        """Return the per-movie aggregates and user profiles for all data applied so far."""
        self._catch_up()
        return TrainingStats(materialize(self._by_movie.read()), self._by_user.read())

    def predict(self, df: DataFrame, model: str = FINAL_MODEL) -> DataFrame:
        """Add `pred`, matching a full refit on all data so far. Only requested or changed profiles are shuffled."""
        effects = fit_from_aggregates(self.tallies(), self._movies, [model])
        return filter_model_to_batch(effects, df).predict(df, model, self._movies)

    def _catch_up(self) -> int:
        """Replay the last logged batch if it was interrupted, and return the latest batch id."""
        last_applied_id = min(table.last_batch() for table in self._updates())
        if last_applied_id < HISTORY_BATCH_ID:
            raise ValueError("the history must be loaded first")
        last_logged_id = self._log.last_batch()
        if last_logged_id > last_applied_id:
            self._add(
                last_logged_id, self._log.read().filter(col("batch") == last_logged_id)
            )
        return max(last_logged_id, last_applied_id)

    def _log_and_add(self, batch_id: int, batch_df: DataFrame) -> None:
        materialized = materialize(batch_df)
        if not materialized.isEmpty():
            self._log.add(batch_id, materialized.withColumn("batch", lit(batch_id)))
            self._add(batch_id, materialized)

    def _add(self, batch_id: int, batch_df: DataFrame) -> None:
        def update_table(
            table: MergeTable, compute_delta: Callable[[DataFrame], DataFrame]
        ) -> None:
            if table.last_batch() < batch_id:
                table.add(batch_id, compute_delta(batch_df))

        run_concurrently(
            batch_df.sparkSession,
            *[partial(update_table, *entry) for entry in self._updates().items()],
        )


def update_and_score(
    model: StoredModel,
    history: DataFrame,
    batches: Sequence[DataFrame],
    scoring_df: DataFrame,
    path: str,
) -> DataFrame:
    """Update the model and publish its predictions to `path`. Any `rating` column in `scoring_df` is ignored."""
    model.load_history(history)
    for events in batches:
        model.apply(events)
    with VersionedDirectory(scoring_df.sparkSession, path).publish() as version_dir:
        return write_table(
            model.predict(scoring_df.drop("rating")), f"{version_dir}/rows"
        )
