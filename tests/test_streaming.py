"""Verify that streaming results match batch results when input arrives incrementally and queries are restarted."""

from functools import partial

import pytest

from ratewright.queries import streams
from ratewright.sources.tables import read_tables, stream_table
from ratewright.storage import buckets
from ratewright.storage.batch_tables import MergeTable
from ratewright.storage.versions import VersionedDirectory
from ratewright.streaming import feed
from ratewright.streaming.lines import read_ingested_lines, start_line_ingest
from tests.samples import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    recorded_plans,
    run_sql,
    session_settings,
    subplans_between_scan_and_join,
    stopped_before_publishing,
    fail_on_read,
    write_rows,
)

# Each case pairs a result factory taking (history, movies, output path) with the reference SQL for its final state.
STREAM_CASES = {
    "current_ratings": (
        lambda history, movies, path: feed.current_ratings(history.sparkSession, path),
        streams.STREAM_CURRENT_RATINGS_SQL,
    ),
    "movie_effects": (
        lambda history, movies, path: feed.movie_effects(history.sparkSession, path),
        streams.STREAM_MOVIE_EFFECTS_SQL,
    ),
    "user_tag_means": (
        lambda history, movies, path: feed.user_tag_means(movies, path),
        streams.STREAM_USER_GENRE_MEANS_SQL,
    ),
    "weekly_tag_means": (
        lambda history, movies, path: feed.weekly_tag_means(movies, path),
        streams.STREAM_WEEKLY_GENRE_STATS_SQL,
    ),
    "user_cohorts": (
        lambda history, movies, path: feed.user_cohorts(history, path),
        streams.STREAM_USER_COHORTS_SQL,
    ),
    "event_predictions": (feed.event_predictions, streams.STREAM_SCORE_RATINGS_SQL),
    "daily_error": (
        lambda history, movies, path: feed.daily_error(history, path),
        streams.STREAM_DAILY_ERROR_SQL,
    ),
}
NUM_CHUNKS = 3


def add_chunk_and_stream(spark, input_dir, table, chunk_id):
    """Write one chunk of a table to the input directory and return a stream of all chunks, one per micro-batch."""
    write_rows(
        input_dir / f"{table}.parquet" / f"{chunk_id}.parquet",
        table,
        make_edge_case_tables()[table][chunk_id::NUM_CHUNKS],
    )
    return stream_table(spark, str(input_dir), table, max_bytes=1)


def delete_checkpoint_commit(output_dir, batch_id):
    """Delete a batch's commit log entry to simulate a crash between the sink write and the checkpoint commit."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (output_dir / "checkpoint" / "commits" / name).unlink()


@pytest.mark.parametrize("name", STREAM_CASES)
def test_feed_results_recover_from_failures_before_and_after_write(
    spark, awkward_dir, tmp_path, name
):
    open_result, reference_sql = STREAM_CASES[name]
    history, movies = read_tables(spark, awkward_dir, "ratings", "movies")
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "result"
    open_result(history, movies, str(output_dir)).catch_up(
        add_chunk_and_stream(spark, input_dir, "rating_feed", 0)
    )

    def resume(chunk_id):
        reopened = open_result(fail_on_read(history), movies, str(output_dir))
        return reopened.catch_up(
            add_chunk_and_stream(spark, input_dir, "rating_feed", chunk_id)
        )

    delete_checkpoint_commit(output_dir, 0)
    with stopped_before_publishing():
        resume(1)
    assert_same_rows(resume(2).toArrow(), run_sql(reference_sql, awkward_dir))


def test_stream_continues_through_table_compaction(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(feed, "MergeTable", partial(MergeTable, max_deltas=1))
    for chunk_id in range(NUM_CHUNKS):
        events = add_chunk_and_stream(
            spark, tmp_path / "inbox", "rating_feed", chunk_id
        )
    (history,) = read_tables(spark, awkward_dir, "ratings")
    result = feed.user_cohorts(history, str(tmp_path / "result")).catch_up(events)
    assert_same_rows(
        result.toArrow(), run_sql(streams.STREAM_USER_COHORTS_SQL, awkward_dir)
    )
    assert [
        version.number
        for version in VersionedDirectory(
            spark, str(tmp_path / "result" / "table")
        ).live()
    ] == [2, 3]


def test_line_ingest_writes_every_line_exactly_once(spark, awkward_dir, tmp_path):
    output_dir = tmp_path / "result"
    for chunk_id in range(NUM_CHUNKS):
        start_line_ingest(
            add_chunk_and_stream(spark, tmp_path / "inbox", "rating_lines", chunk_id),
            str(output_dir),
        ).awaitTermination()
        if chunk_id == 0:
            delete_checkpoint_commit(output_dir, chunk_id)

    records, quarantine = read_ingested_lines(spark, str(output_dir))
    expected = run_sql(streams.STREAM_INGEST_RATING_LINES_SQL, awkward_dir)
    assert_same_rows(records.toArrow(), expected)
    valid_line_ids = set(expected["line_id"].to_pylist())
    malformed_lines = [
        line
        for line in make_edge_case_tables()["rating_lines"]
        if line[0] not in valid_line_ids
    ]
    assert sorted(quarantine.select("line_id", "line").collect()) == malformed_lines


def test_running_stream_updates_result_after_each_batch(spark, tmp_path):
    input_dir = tmp_path / "rating_feed.parquet"
    write_rows(input_dir / "0.parquet", "rating_feed", [(1, 1, 10, 4.0, 0, 0)])
    view = feed.movie_effects(spark, str(tmp_path / "result"))
    query = view.start(
        stream_table(spark, str(tmp_path), "rating_feed"), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert view.read().collect() == [(10, 1, 4.0, 0.0)]
        write_rows(
            tmp_path / "next.parquet",
            "rating_feed",
            [(1, 1, 10, 4.0, 0, 0), (2, 1, 20, 2.0, 0, 0)],
        )
        (input_dir / "1.parquet").hardlink_to(tmp_path / "next.parquet")
        query.processAllAvailable()
        assert sorted(view.read().collect()) == [(10, 1, 4.0, 1.0), (20, 1, 2.0, -1.0)]
        assert any(
            "rocksdb" in name
            for name in query.recentProgress[0].stateOperators[0].customMetrics
        )
    finally:
        query.stop()


def test_redelivered_events_are_partially_deduplicated_before_shuffle(
    spark, tmp_path, capsys
):
    write_rows(
        tmp_path / "rating_feed.parquet",
        "rating_feed",
        [(1, 1, 10, 4.0, 0, 0)] * 50_000,
    )
    view = feed.movie_effects(spark, str(tmp_path / "result"))
    query = view.start(stream_table(spark, str(tmp_path), "rating_feed"))
    query.awaitTermination()
    assert view.read().collect() == [(10, 1, 4.0, 0.0)]
    query.explain()
    pre_shuffle_plan = capsys.readouterr().out.partition(
        "Exchange hashpartitioning(event_id"
    )[2]
    assert "partial_first" in pre_shuffle_plan and "Arrow" not in pre_shuffle_plan


def test_scoring_large_batch_does_not_shuffle_stored_user_preferences(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "MAX_LISTED_KEYS", 1)
    view = feed.event_predictions(
        *read_tables(spark, awkward_dir, "ratings", "movies"), str(tmp_path)
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_plans(spark) as plans:
        result = view.catch_up(stream_table(spark, awkward_dir, "rating_feed"))
    assert_same_rows(
        result.toArrow(), run_sql(streams.STREAM_SCORE_RATINGS_SQL, awkward_dir)
    )
    (preferences_subplan,) = subplans_between_scan_and_join(
        "".join(plans), "Bucketed: true"
    )
    assert "Exchange" not in preferences_subplan
