"""Incrementally update the final model from event batches, without reprocessing the history."""

from pyspark.sql import DataFrame

from ratewright.operators.profiles import user_profiles
from ratewright.operators.tallies import aggregate_ratings
from ratewright.plans.effect_refresh import split_by_received_time, filter_new_events
from ratewright.plans.stored_model import StoredModel, Updates, update_and_score
from ratewright.storage.batch_tables import HISTORY_BATCH_ID, MAX_DELTAS
from ratewright.storage.scratch import scratch_scope

_EVENT_SCHEMA = "event_id bigint, user_id bigint, movie_id bigint, rating double"


class RefreshableModel(StoredModel):
    """A stored model that includes every rating, even repeat ratings of a movie by the same user.

    Each rating is attributed to the tags that its movie has in `movies` when the rating is added.
    """

    def __init__(self, movies: DataFrame, path: str, max_deltas: int = MAX_DELTAS):
        super().__init__(movies, path, _EVENT_SCHEMA, max_deltas)

    def load_history(self, ratings: DataFrame) -> None:
        """Initialize the model from the rating log. If it is already initialized, the ratings are not read."""
        self._add(HISTORY_BATCH_ID, ratings)

    def apply(self, events: DataFrame) -> None:
        """Add unprocessed events to the model. Batches may be replayed, overlap or be split differently."""
        batch_id = self._catch_up() + 1
        with scratch_scope():
            self._log_and_add(batch_id, filter_new_events(events, self._log.read()))

    def _updates(self) -> Updates:
        return {
            self._by_movie: lambda ratings: aggregate_ratings(ratings, "movie_id"),
            self._by_user: lambda ratings: user_profiles(ratings, self._movies),
        }


def refresh_and_score(
    history: DataFrame,
    feed: DataFrame,
    movies: DataFrame,
    rows: DataFrame,
    out_dir: str,
    n_batches: int = 1,
) -> DataFrame:
    """Apply any unprocessed history and feed events to the stored final model, and publish its predictions.

    `out_dir` contains `model` and `predictions`. Any ratings in the `rows` to score are ignored.
    """
    model = RefreshableModel(movies, f"{out_dir}/model")
    return update_and_score(
        model,
        history,
        split_by_received_time(feed, n_batches),
        rows,
        f"{out_dir}/predictions",
    )
