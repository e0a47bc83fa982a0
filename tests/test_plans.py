"""Test the outputs of multi-step jobs and their behavior when interrupted and rerun."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ratewright.cli import main
from ratewright.plans.current_ratings import current_ratings_table, upsert_ratings
from ratewright.plans.effect_refresh import (
    EffectStore,
    split_by_received_time,
    refresh_effects,
)
from ratewright.plans.exports import export_csv
from ratewright.plans.ingest import ingest
from ratewright.plans.predictions import train_and_export
from ratewright.plans.submission import prepare_submission
from ratewright.queries import jobs, sql
from ratewright.sizing import create_local_df
from ratewright.sources.lines import parse_ratings
from ratewright.sources.tables import (
    LINES_SCHEMA,
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    SCHEMAS,
    read_table,
    read_tables,
)
from ratewright.storage.versions import VersionedDirectory
from tests.samples import MALFORMED_RATING_LINES, number_lines
from tests.support import (
    assert_same_rows,
    to_multiset,
    run_sql,
    stopped_before_publishing,
    fail_on_read,
)


def published(spark, out_dir):
    return Path(VersionedDirectory(spark, str(out_dir)).current())


def read_csv_head(csv_dir):
    return (
        max(csv_dir.glob("part-*"), key=lambda part: part.stat().st_size)
        .read_text()
        .split("\n")[:2]
    )


def test_ingest_quarantines_raw_malformed_lines_and_overwrites_on_rerun(
    spark, tmp_path
):
    ingest(
        create_local_df(spark, number_lines(["9::9::1::9", "old"]), LINES_SCHEMA),
        parse_ratings,
        str(tmp_path),
    )
    ingest(
        create_local_df(
            spark, number_lines([*MALFORMED_RATING_LINES, "1::2::3::4"]), LINES_SCHEMA
        ),
        parse_ratings,
        str(tmp_path),
    )
    lines_dir = published(spark, tmp_path) / "lines"
    valid_df, quarantined_df = (
        spark.read.parquet(str(lines_dir / f"status={status}"))
        for status in ("ok", "malformed")
    )
    assert valid_df.drop("line_id").collect() == [(None, 1, 2, 3.0, 4)]
    assert sorted(quarantined_df.select("line_id", "line").collect()) == number_lines(
        MALFORMED_RATING_LINES
    )


def test_submission_job_writes_each_line_once_after_interruption(
    spark, awkward_dir, tmp_path
):
    raw_tables = read_tables(spark, awkward_dir, "rating_lines", "movie_lines")
    with stopped_before_publishing():
        prepare_submission(*raw_tables, str(tmp_path))
    training, validation, _ = prepare_submission(*raw_tables, str(tmp_path))

    expected_sql = f"{sql.WITH_RAW_FILES} SELECT * FROM parsed_ratings LEFT JOIN movies USING (movie_id)"
    assert_same_rows(
        training.unionByName(validation).toArrow(), run_sql(expected_sql, awkward_dir)
    )
    version_dir = published(spark, tmp_path)
    assert read_csv_head(version_dir / "movies.csv")[0] == "movie_id,title,genres"
    assert (
        read_csv_head(version_dir / "enriched.csv")[0]
        == "line_id,user_id,movie_id,rating,ts,title,genres"
    )
    header, record = read_csv_head(version_dir / "submission.csv")
    assert header == "user_id,movie_id,rating"
    assert record.endswith(",")


def test_prediction_job_reports_rmse_and_omits_rating_from_export(
    spark, awkward_dir, tmp_path
):
    result = train_and_export(
        *read_tables(spark, awkward_dir, "rating_lines", "movie_lines"), str(tmp_path)
    )
    expected = run_sql(
        f"{sql.WITH_RAW_FILES} SELECT {sql.rmse('final')} FROM scored", awkward_dir
    )[0][0].as_py()
    version_dir = published(spark, tmp_path)
    assert result.rmse == pytest.approx(expected)
    assert pq.read_table(version_dir / "metrics")["rmse"].to_pylist() == [result.rmse]
    assert (
        read_csv_head(version_dir / "predictions.csv")[0]
        == "user_id,movie_id,ts,title,genres,pred"
    )


def test_lossy_csv_export_is_not_published(spark, tmp_path):
    movies = create_local_df(
        spark, [(1, "Title", "Drama\n2,Other,Comedy")], MOVIES_SCHEMA
    )
    with pytest.raises(ValueError, match="does not read back"):
        export_csv(create_local_df(spark, [], RATINGS_SCHEMA), movies, str(tmp_path))
    assert not VersionedDirectory(spark, str(tmp_path)).published()


def test_upsert_precedence(spark, tmp_path):
    history = [
        (1, 1, 2.0, 50),
        (1, 1, 3.0, 50),
        (1, 2, 5.0, 50),
        (1, 3, 5.0, 50),
        (1, 4, 5.0, None),
    ]
    feed = [
        (7, 1, 2, 1.0, 50, 0),
        (6, 1, 2, 4.0, 50, 0),
        (8, 1, 3, 1.0, 49, 0),
        (9, 1, 4, 1.0, 0, 0),
        (10, 1, 1, None, 99, 0),
    ]
    upsert_ratings(create_local_df(spark, history, RATINGS_SCHEMA), str(tmp_path))
    merged = upsert_ratings(
        create_local_df(spark, feed, SCHEMAS["rating_feed"]), str(tmp_path)
    )
    assert dict(merged.select("movie_id", "rating").collect()) == {
        1: 3.0,
        2: 1.0,
        3: 5.0,
        4: 1.0,
    }


def test_interrupted_upsert_leaves_table_unchanged_and_retry_is_idempotent(
    spark, awkward_dir, tmp_path
):
    ratings, feed = read_tables(spark, awkward_dir, "ratings", "rating_feed")
    initial_rows = to_multiset(upsert_ratings(ratings, str(tmp_path)))
    with stopped_before_publishing():
        upsert_ratings(feed, str(tmp_path))
    assert (
        to_multiset(current_ratings_table(spark, str(tmp_path)).read()) == initial_rows
    )
    for _ in range(2):
        merged = upsert_ratings(feed, str(tmp_path)).drop("event_id")
        assert_same_rows(
            merged.toArrow(), run_sql(jobs.UPSERT_RATING_FEED_SQL, awkward_dir)
        )


def assert_matches_full_refit(effects, data_dir):
    assert_same_rows(
        effects.toArrow(), run_sql(jobs.REFRESH_EFFECTS_INCREMENTALLY_SQL, data_dir)
    )


def test_interrupted_refresh_resumes_with_different_batch_boundaries(
    spark, awkward_dir, tmp_path
):
    ratings, feed = read_tables(spark, awkward_dir, "ratings", "rating_feed")
    with stopped_before_publishing("v00000002"):
        refresh_effects(
            ratings,
            [
                feed.filter("event_id < 150"),
                feed.filter("event_id BETWEEN 100 AND 300"),
            ],
            str(tmp_path),
        )
    assert_matches_full_refit(
        refresh_effects(
            fail_on_read(ratings), split_by_received_time(feed, 3), str(tmp_path)
        ),
        awkward_dir,
    )


@pytest.mark.parametrize(
    "later", ["true", "event_id >= 200"], ids=["grown feed", "only new events"]
)
def test_existing_store_applies_only_new_events(spark, awkward_dir, tmp_path, later):
    ratings, feed = read_tables(spark, awkward_dir, "ratings", "rating_feed")
    refresh_effects(
        ratings, split_by_received_time(feed.filter("event_id < 200"), 2), str(tmp_path)
    )
    effects = refresh_effects(
        fail_on_read(ratings),
        split_by_received_time(feed.filter(later), 2),
        str(tmp_path),
    )
    assert_matches_full_refit(effects, awkward_dir)

    latest_version = published(spark, tmp_path)
    EffectStore(spark, str(tmp_path)).apply(feed)
    assert published(spark, tmp_path) == latest_version


def test_effect_store_requires_loaded_history(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="history must be loaded"):
        EffectStore(spark, str(tmp_path)).apply(
            read_table(spark, awkward_dir, "rating_feed")
        )


def test_report_command_builds_all_tables_from_text_files(
    spark, data_root, tmp_path, capsys
):
    data_dir = f"{data_root}/sf0.001"
    for name in ("rating", "movie"):
        lines = (
            pq.read_table(f"{data_dir}/{name}_lines.parquet")
            .sort_by("line_id")["line"]
            .fill_null("")
        )
        (tmp_path / f"{name}s.dat").write_bytes("\n".join(lines.to_pylist()).encode())
    main(
        [
            "report",
            f"--ratings={tmp_path}/ratings.dat",
            f"--movies={tmp_path}/movies.dat",
            f"--out={tmp_path}/out",
        ]
    )

    report_dir = Path(capsys.readouterr().out.strip())
    leaderboard = pq.read_table(report_dir / "leaderboard")
    assert leaderboard["place"].to_pylist() == list(range(1, 10))
    assert_same_rows(leaderboard, run_sql(jobs.ANALYSIS_REPORT_SQL, data_dir))
    count_sql = "count(*) AS n"
    count_and_mean_sql = "count(*) AS n, avg(rating) AS mean_rating"
    expected = {
        "counts_by_rating": f"rating, {count_sql} FROM rated GROUP BY ALL",
        "counts_by_whole_star": f"whole_star, {count_sql} FROM rated GROUP BY ALL",
        "counts_by_first_genre": f"""string_split(genres, '|')[1] AS first_genre, whole_star, {count_sql}
            FROM rated GROUP BY ALL""",
        "counts_by_review_year": f"review_yr, {count_sql} FROM rated GROUP BY ALL",
        "means_by_review_year": f"""review_yr, {count_and_mean_sql}, 4 * count(*) < avg(count(*)) OVER () AS is_thin
            FROM rated GROUP BY review_yr""",
        "headline_numbers": f"""* EXCLUDE (rmse_final) FROM ({jobs.STUDY_FROM_STORED_SPLIT_SQL})
            WHERE split = 'training'""",
        "means_by_release_year": f"release_yr, {count_and_mean_sql} FROM rated GROUP BY ALL",
        "means_by_age": f"movie_age, {count_and_mean_sql} FROM rated GROUP BY ALL",
        "means_by_tag": f"genre, {count_and_mean_sql} FROM tagged GROUP BY ALL",
        "user_tag_means": """DISTINCT user_id, genre, avg(rating) OVER (PARTITION BY user_id, genre) AS user_mean,
            avg(rating) OVER (PARTITION BY genre) AS genre_mean, CASE WHEN place <= 100 THEN n END AS top_user_n
            FROM tagged JOIN users USING (user_id)""",
    }
    for name, select_sql in expected.items():
        assert_same_rows(
            pq.read_table(report_dir / name),
            run_sql(f"{sql.WITH_RAW_FILES} SELECT {select_sql}", data_dir),
        )


def test_query_and_list_commands(spark, awkward_dir, tmp_path, capsys):
    main(
        [
            "query",
            "rating_distribution",
            f"--data={awkward_dir}",
            f"--out={tmp_path}/result",
        ]
    )
    assert pq.read_table(tmp_path / "result").num_rows == 10
    main(["list"])
    assert "rating_distribution" in capsys.readouterr().out
