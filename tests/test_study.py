"""Verify that the report and predictions share one train/validation split, built from raw lines or a CSV export."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ratewright.cli import main
from ratewright.models.store import load_model
from ratewright.plans.selection import select_and_publish
from ratewright.plans.sets import load_splits, split_export, split_raw_files
from ratewright.plans.study import reconcile_input_lines, study_export
from ratewright.queries import jobs
from ratewright.sizing import create_local_df
from ratewright.sources.lines import EXPORT_HEADER
from ratewright.sources.tables import LINES_SCHEMA, read_tables
from ratewright.storage.versions import VersionedDirectory
from tests.samples import number_lines
from tests.support import (
    assert_same_rows,
    to_multiset,
    run_sql,
    stopped_before_publishing,
    write_data_dir,
)


@pytest.fixture(scope="module")
def sets_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("sets"))
    split_raw_files(
        *read_tables(spark, awkward_dir, "rating_lines", "movie_lines"), output_dir
    )
    return output_dir


def test_leaderboard_from_stored_splits_matches_sql_on_raw_lines(
    sets_dir, awkward_dir, tmp_path
):
    main(["report", f"--sets={sets_dir}", f"--out={tmp_path}"])
    report_dir = tmp_path / (tmp_path / "_CURRENT").read_text()
    assert_same_rows(
        pq.read_table(report_dir / "leaderboard"),
        run_sql(jobs.ANALYSIS_REPORT_SQL, awkward_dir),
    )


def test_study_from_csv_export_matches_sql_on_raw_lines(
    spark, sets_dir, awkward_dir, tmp_path, capsys
):
    def format_field(value):
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "NA" if value is None else str(value)

    rows = sorted(
        row for split_df in load_splits(spark, sets_dir) for row in split_df.collect()
    )
    (tmp_path / "export.csv").write_bytes(
        "\n".join(
            [EXPORT_HEADER, *[",".join(map(format_field, row[1:])) for row in rows]]
        ).encode()
    )
    main(["study", f"--export={tmp_path}/export.csv", f"--out={tmp_path}/out"])

    _, report_dir, predictions_dir = map(Path, capsys.readouterr().out.split())
    assert_same_rows(
        pq.read_table(report_dir / "leaderboard"),
        run_sql(jobs.ANALYSIS_REPORT_SQL, awkward_dir),
    )
    scored = pq.read_table(predictions_dir / "scored").drop_columns(
        ["line_id", "rating"]
    )
    assert_same_rows(
        scored, run_sql(jobs.TRAIN_AND_EXPORT_PREDICTIONS_SQL, awkward_dir)
    )


def test_load_splits_ignores_uncommitted_writes(spark, sets_dir):
    expected = to_multiset(load_splits(spark, sets_dir).validation)
    with stopped_before_publishing():
        split_export(create_local_df(spark, [], LINES_SCHEMA), sets_dir)
    assert to_multiset(load_splits(spark, sets_dir).validation) == expected


def test_study_export_preserves_per_record_genres(spark, tmp_path):
    # Both ratings fall into one stratum, whose first line is held out.
    lines = [
        '1,1,4,0,"M","A"',
        '1,1,4,0,"M","A"',
        *['1,1,1,0,"M","B"'] * 3,
        '1,1,4.2,0,"M","A"',
        "NA,1,4,0,NA,NA",
        EXPORT_HEADER,
    ]
    study, quarantine = study_export(
        create_local_df(spark, number_lines(lines), LINES_SCHEMA), str(tmp_path)
    )
    reconciled = sorted(reconcile_input_lines(study, quarantine).collect())
    assert [row.status for row in reconciled] == [
        "validation",
        *["training"] * 4,
        "rejected",
        "rejected",
        "header",
    ]
    assert [row.pred for row in reconciled] == [4.0, *[None] * 7]
    assert (
        sorted(quarantine.select("line_id", "line").collect())
        == number_lines(lines)[5:]
    )


def test_selection_saves_best_model_and_evaluates_it_on_test_set(
    spark, awkward_dir, tmp_path
):
    ratings, movies, test_df = read_tables(
        spark, awkward_dir, "ratings", "movies", "test_ratings"
    )
    comparison, best, predictions = select_and_publish(
        ratings, movies, test_df, str(tmp_path)
    )
    rmses = dict(comparison.select("model", "rmse").collect())
    best = best.first()
    assert len(rmses) == 15 and rmses[best.model] == best.validation_rmse == min(
        filter(None, rmses.values())
    )

    loaded_model = load_model(
        spark, f"{VersionedDirectory(spark, str(tmp_path)).current()}/model"
    )
    scored = loaded_model.predict(test_df, best.model, movies)
    assert_same_rows(
        scored.select("test_id", "pred").toArrow(),
        predictions.select("test_id", "pred").toArrow(),
    )
    scored_pdf = scored.toPandas()
    assert best.n_missing == scored_pdf.pred.isna().sum()
    assert best.test_rmse == pytest.approx(
        ((scored_pdf.pred - scored_pdf.rating) ** 2).mean() ** 0.5
    )


def test_selection_falls_back_to_mean_model_without_validation_rows(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        ratings=[(1, 1, 2.0, 0), (2, 2, 5.0, 0)],
        test_ratings=[(7, 3, 3, None, 0)],
    )
    assert jobs.select_and_publish_model(spark, data_dir).collect() == [
        (7, "mean", None, 3.5)
    ]
