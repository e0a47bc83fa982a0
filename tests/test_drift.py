"""Test drift against hand-computed values. The baseline has two 4-star and two 2-star ratings of one tagged movie."""

import math
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ratewright.cli import main
from ratewright.plans.drift import load_profile, report_drift, store_profile
from ratewright.queries import jobs
from ratewright.sizing import create_local_df
from ratewright.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, SCHEMAS
from tests.samples import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    to_multiset,
    run_sql,
    stopped_before_publishing,
    write_data_dir,
)

FIRST_MONDAY_TS = 4 * 86_400
THE_WEEK_BEFORE = date(1969, 12, 29)
THAT_WEEK = date(1970, 1, 5)


@pytest.fixture(scope="module")
def movies(spark):
    return create_local_df(
        spark, [(1, "Old (1960)", "A|B"), (2, "Undated", None)], MOVIES_SCHEMA
    )


@pytest.fixture(scope="module")
def out_dir(spark, movies, tmp_path_factory):
    profile_dir = str(tmp_path_factory.mktemp("drift"))
    store_profile(
        create_local_df(
            spark, [(1, 1, 4.0, 0), (1, 1, 2.0, 0), (1, 2, None, 0)] * 2, RATINGS_SCHEMA
        ),
        movies,
        profile_dir,
    )
    return profile_dir


def test_weekly_drift_for_matching_shifted_and_unseen_values(spark, movies, out_dir):
    matching_events = [
        (1, 5, 1, 4.0, 0, 0),
        (2, 5, 1, 2.0, 0, FIRST_MONDAY_TS - 1),
        (1, 5, 1, 4.0, 0, 0),
    ]
    drifted_events = [
        (3, 5, 2, 4.0, 0, FIRST_MONDAY_TS),
        (4, 5, 1, None, 0, 99 * FIRST_MONDAY_TS),
    ]
    report = report_drift(
        create_local_df(
            spark, matching_events + drifted_events, SCHEMAS["rating_feed"]
        ),
        movies,
        out_dir,
    )
    rating_divergence = (math.log2(4 / 3) + math.log2(2 / 3) / 2 + 1 / 2) / 2
    assert {row[:2]: row[2:] for row in report.weekly.collect()} == {
        **{
            (THE_WEEK_BEFORE, dimension): (2, 0, 0)
            for dimension in ("rating", "movie", "age")
        },
        (THE_WEEK_BEFORE, "tag"): (4, 0, 0),
        (THAT_WEEK, "rating"): (1, 0, pytest.approx(rating_divergence)),
        (THAT_WEEK, "movie"): (1, 1, 1),
        (THAT_WEEK, "age"): (1, 1, 1),
        (THAT_WEEK, "tag"): (0, 0, None),
    }
    shifts = report.largest_shifts.filter("part > 0").select(
        "week_start", "dimension", "label", "n_profile", "place"
    )
    assert set(to_multiset(shifts)) == {
        (THAT_WEEK, "rating", "4.0", 2, 1),
        (THAT_WEEK, "movie", "2", 0, 1),
        (THAT_WEEK, "age", None, 0, 1),
    }


def test_load_profile_ignores_interrupted_write(spark, movies, out_dir):
    before = to_multiset(load_profile(spark, out_dir))
    with stopped_before_publishing():
        store_profile(
            create_local_df(spark, [(1, 2, 1.0, 0)], RATINGS_SCHEMA), movies, out_dir
        )
    assert to_multiset(load_profile(spark, out_dir)) == before


def test_empty_baseline_reports_all_values_unseen_and_null_divergence(
    spark, movies, tmp_path
):
    feed = create_local_df(spark, [(1, 5, 1, 4.0, 0, 0)], SCHEMAS["rating_feed"])
    with pytest.raises(FileNotFoundError):
        report_drift(feed, movies, str(tmp_path))
    store_profile(create_local_df(spark, [], RATINGS_SCHEMA), movies, str(tmp_path))
    rows = report_drift(feed, movies, str(tmp_path)).weekly.collect()
    assert sorted(row[2:] for row in rows) == [(1, 1, None)] * 3 + [(2, 2, None)]


def test_drift_command_does_not_require_training_ratings(
    spark, awkward_dir, tmp_path, capsys
):
    no_ratings_dir = write_data_dir(
        tmp_path / "data", **make_edge_case_tables() | {"ratings": []}
    )
    main(["profile", f"--data={awkward_dir}", f"--out={tmp_path}/out"])
    main(["drift", f"--data={no_ratings_dir}", f"--out={tmp_path}/out"])
    weekly = pq.read_table(Path(capsys.readouterr().out.split()[-1]) / "weekly")
    assert_same_rows(weekly, run_sql(jobs.FEED_DRIFT_REPORT_SQL, awkward_dir))
