"""Keep the final model fitted on each user's latest ratings as they are inserted, updated and deleted.

Alongside its stats, the model stores the current rating for each (user, movie) pair. Each batch is compared with the
stored rows for its pairs. If an incoming rating is newer, the old one is subtracted from the movie stats and the user
profile, and the new one is added. Half-star ratings cancel exactly, so no floating-point error accumulates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from ratewright.operators.lookup import lookup
from ratewright.operators.profiles import negate_profiles, user_profiles
from ratewright.operators.salting import Salting
from ratewright.operators.tallies import negate_stats, rated, to_unit_stats
from ratewright.plans.current_ratings import as_changes
from ratewright.plans.effect_refresh import split_by_received_time
from ratewright.plans.stored_model import StoredModel, Updates, update_and_score
from ratewright.sizing import partition_by
from ratewright.storage.batch_tables import HISTORY_BATCH_ID, MAX_DELTAS, MergeTable
from ratewright.storage.scratch import materialize, scratch_scope

_PAIR_KEYS = ["user_id", "movie_id"]
_RECENCY_COLUMNS = ("ts", "event_id", "rating")
_CURRENT = "user_id bigint, movie_id bigint, ts bigint, event_id bigint, rating double, genres string"
_REPLACED_SCHEMA = "struct<rating: double, genres: string>"
# Tombstones use the maximum event id, so a deletion takes precedence over any rating with the same timestamp.
_TOMBSTONE = 2**63 - 1


class RevisableModel(StoredModel):
    """A stored model that includes only the latest rating for each user and movie.

    Recency is ordered by `ts`, then `event_id`, then `rating`, with nulls lowest, so the model does not depend on
    batch order. A rating is attributed to the tags that its movie had when it was added, and is retracted from
    those same tags even if the catalogue has since changed.
    """

    def __init__(self, movies: DataFrame, path: str, max_deltas: int = MAX_DELTAS):
        super().__init__(
            movies, path, f"{_CURRENT}, replaced {_REPLACED_SCHEMA}", max_deltas
        )
        self._current = MergeTable(
            movies.sparkSession,
            f"{path}/current",
            _CURRENT,
            _PAIR_KEYS,
            _get_latest_records,
            max_deltas,
        )

    def load_history(self, ratings: DataFrame) -> None:
        """Initialize from the latest rating per pair in the log. If already initialized, the log is not read."""
        if self._current.last_batch() < HISTORY_BATCH_ID:
            self._current.add(
                HISTORY_BATCH_ID, self._gather_by_pair(as_changes(ratings))
            )
        self._add(
            HISTORY_BATCH_ID,
            self._current.stored_rows().withColumn(
                "replaced", lit(None).cast(_REPLACED_SCHEMA)
            ),
        )

    def apply(self, events: DataFrame) -> None:
        """Upsert newer ratings. Stale, redelivered and unrated events have no effect."""
        self._revise(as_changes(events))

    def withdraw(self, requests: DataFrame) -> None:
        """Soft-delete the ratings of `movie_id` by `user_id` up to `ts`, including any that arrive late.

        Ratings after `ts` still apply. Deleted ratings remain in the log and in older parts of the tables.
        """
        self._revise(
            requests.selectExpr(
                *_PAIR_KEYS,
                "ts",
                f"{_TOMBSTONE} AS event_id",
                "CAST(NULL AS DOUBLE) AS rating",
            )
        )

    def ratings(self) -> DataFrame:
        """Return the current ratings, one per user and movie."""
        self._catch_up()
        return rated(self._current.read()).select(*_PAIR_KEYS, "rating", "ts")

    def _revise(self, changes: DataFrame) -> None:
        batch_id = self._catch_up() + 1
        with scratch_scope():
            incoming = materialize(
                _get_latest_records(self._with_genres(changes), *_PAIR_KEYS)
            )
            existing = self._current.rows_for(incoming).select(
                *_PAIR_KEYS,
                struct(*_RECENCY_COLUMNS).alias("recency"),
                struct("rating", "genres").alias("replaced"),
            )
            is_newer = isnull("recency") | (struct(*_RECENCY_COLUMNS) > col("recency"))
            self._log_and_add(
                batch_id,
                incoming.join(existing, _PAIR_KEYS, "left")
                .filter(is_newer)
                .drop("recency"),
            )

    def _gather_by_pair(self, changes: DataFrame) -> DataFrame:
        """Partition by pair, deduplicating hot keys first. Few pairs repeat, so only those justify a pre-shuffle sort."""
        salting = Salting.measure(changes, _PAIR_KEYS)
        rows = self._with_genres(changes.filter(~salting.is_hot()))
        if salting.hot_hashes:
            rows = rows.unionByName(
                _get_latest_records(
                    self._with_genres(changes.filter(salting.is_hot())), *_PAIR_KEYS
                )
            )
        return partition_by(rows, *_PAIR_KEYS)

    def _with_genres(self, changes: DataFrame) -> DataFrame:
        return lookup(changes, self._movies.select("movie_id", "genres"), "movie_id")

    def _updates(self) -> Updates:
        return {
            self._current: lambda revisions: revisions.select(
                *_PAIR_KEYS, *_RECENCY_COLUMNS, "genres"
            ),
            self._by_movie: _movie_deltas,
            self._by_user: _profile_deltas,
        }


def _get_latest_records(rows: DataFrame, *keys: str) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(F.max(struct(*_RECENCY_COLUMNS, "genres")).alias("newest"))
        .select(*keys, "newest.*")
    )


def _replaced_ratings(revisions: DataFrame) -> DataFrame:
    return rated(revisions.select(*_PAIR_KEYS, "replaced.*"))


def _movie_deltas(revisions: DataFrame) -> DataFrame:
    retractions = negate_stats(to_unit_stats(_replaced_ratings(revisions), "movie_id"))
    return to_unit_stats(revisions, "movie_id").unionByName(retractions)


def _profile_deltas(revisions: DataFrame) -> DataFrame:
    return user_profiles(revisions, None).unionByName(
        negate_profiles(user_profiles(_replaced_ratings(revisions), None))
    )


def revise_and_score(
    history: DataFrame,
    feed: DataFrame,
    movies: DataFrame,
    rows: DataFrame,
    out_dir: str,
    n_batches: int = 1,
) -> DataFrame:
    """Update the final model with the latest rating for each user and movie, and publish its predictions.

    `out_dir` contains `revisable_model` and `predictions`. Any ratings in the `rows` to score are ignored.
    """
    model = RevisableModel(movies, f"{out_dir}/revisable_model")
    return update_and_score(
        model,
        history,
        split_by_received_time(feed, n_batches),
        rows,
        f"{out_dir}/predictions",
    )
