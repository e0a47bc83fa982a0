"""Test that an incrementally refreshed model matches a full refit, including after interruptions and replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ratewright.cli import main
from ratewright.plans.effect_refresh import split_by_received_time
from ratewright.plans.model_refresh import RefreshableModel
from ratewright.queries import jobs, sql
from ratewright.sizing import create_local_df
from ratewright.sources.tables import SCHEMAS, read_tables
from ratewright.storage import buckets
from ratewright.storage.versions import VersionedDirectory
from tests.plain import ReferenceQueries, group_rows
from tests.samples import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    physical_plan,
    run_sql,
    session_settings,
    subplans_between_scan_and_join,
    stopped_before_publishing,
    fail_on_read,
    write_data_dir,
)


@pytest.fixture
def tables(spark, awkward_dir):
    return read_tables(
        spark, awkward_dir, "ratings", "rating_feed", "movies", "test_ratings"
    )


def init_model(ratings, movies, path, **options):
    model = RefreshableModel(movies, str(path), **options)
    model.load_history(ratings)
    return model


def assert_ratings_counted_once(model):
    def count_and_sum(rows):
        return len(rows), sum(row.stars for row in rows)

    inputs = make_edge_case_tables()
    rated = ReferenceQueries(
        inputs
        | {
            "ratings": inputs["ratings"]
            + [row[1:5] for row in set(inputs["rating_feed"])]
        }
    ).rated
    by_movie, by_user = (
        {row[0]: row[1:] for row in table.collect()} for table in model.tallies()
    )
    assert by_movie == {
        movie: count_and_sum(movie_rows)
        for (movie,), movie_rows in group_rows(rated, "movie").items()
    }
    assert by_user == {
        user: (
            *count_and_sum(user_rows),
            {
                tag: count_and_sum(rows)
                for (tag,), rows in group_rows(user_rows, "tag").items()
            },
        )
        for (user,), user_rows in group_rows(rated, "user").items()
    }


def test_compacted_batches_match_full_refit(tables, awkward_dir, tmp_path):
    ratings, feed, movies, test_ratings = tables
    model = init_model(ratings, movies, tmp_path, max_deltas=1)
    for events in split_by_received_time(feed, 3):
        model.apply(events)
    assert_ratings_counted_once(model)
    expected_sql = f"{sql.WITH_LOG_AND_FEED} SELECT test_id, {sql.prediction('movie+taste_sum')} AS pred FROM terms"
    predictions = model.predict(test_ratings, "movie+taste_sum").select(
        "test_id", "pred"
    )
    assert_same_rows(predictions.toArrow(), run_sql(expected_sql, awkward_dir))


@pytest.mark.parametrize("table", ["log", "by_user"])
def test_interrupted_batch_is_applied_exactly_once(tables, tmp_path, table):
    ratings, feed, movies, _ = tables
    model = init_model(ratings, movies, tmp_path)
    with stopped_before_publishing(f"/{table}/v"):
        model.apply(feed.filter("event_id < 200"))
    resumed = init_model(fail_on_read(ratings), movies, tmp_path)
    resumed.apply(feed)
    assert_ratings_counted_once(resumed)


def test_event_writes_single_profile_delta_and_bucketed_profiles_are_not_shuffled(
    spark, tables, tmp_path, monkeypatch
):
    ratings, _, movies, test_ratings = tables
    model = init_model(ratings, movies, tmp_path)
    event = create_local_df(spark, [(1, 5, 1, 4.0, 0, 0)], SCHEMAS["rating_feed"])
    model.apply(event)
    model.apply(event)
    _, delta = VersionedDirectory(spark, f"{tmp_path}/by_user").published()
    assert pq.read_table(
        f"{delta.path}/rows", columns=["user_id", "n"]
    ).to_pylist() == [{"user_id": 5, "n": 1}]

    monkeypatch.setattr(buckets, "MAX_LISTED_KEYS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        subplans = subplans_between_scan_and_join(
            physical_plan(model.predict(test_ratings)), "Bucketed: true"
        )
    assert subplans and not any("Exchange" in subplan for subplan in subplans)


def test_apply_requires_loaded_history(tables, tmp_path):
    _, feed, movies, _ = tables
    with pytest.raises(ValueError, match="history"):
        RefreshableModel(movies, str(tmp_path)).apply(feed)


def test_refresh_command_applies_new_events_and_loads_history_once(
    spark, awkward_dir, tmp_path, capsys
):
    inputs = make_edge_case_tables()
    initial_dir = write_data_dir(
        tmp_path / "earlier", **inputs | {"rating_feed": inputs["rating_feed"][:100]}
    )
    updated_dir = write_data_dir(tmp_path / "later", **inputs | {"ratings": []})
    for data_dir in (initial_dir, updated_dir):
        main(["refresh", f"--data={data_dir}", f"--out={tmp_path}/out"])
    predictions = pq.read_table(Path(capsys.readouterr().out.split()[-1]) / "rows")
    assert_same_rows(predictions, run_sql(jobs.REFRESH_FINAL_MODEL_SQL, awkward_dir))
