"""Run the end-to-end study on a single split, publishing `sets`, `report` and `predictions` independently."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratewright.concurrency import run_concurrently
from ratewright.functions.draws import DEFAULT_SEED
from ratewright.operators.holdout import HOLDOUT_FRACTION, Split
from ratewright.operators.reshape import union_all
from ratewright.plans.predictions import PredictionExport, export_from_sets
from ratewright.plans.report import fit_training_set, report_on_sets
from ratewright.plans.sets import load_splits, split_export, split_raw_files
from ratewright.storage.scratch import scratch_scope


class Study(NamedTuple):
    """The stored splits, the report tables keyed by name, and the final model's predictions."""

    sets: Split
    report: dict[str, DataFrame]
    predictions: PredictionExport


def study_raw_files(
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    out_dir: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Study:
    """Split the raw lines once, then build the report and predictions using only the stored splits."""
    split_raw_files(rating_lines, movie_lines, f"{out_dir}/sets", fraction, seed)
    return _run_from_stored_splits(rating_lines.sparkSession, out_dir)


def study_export(
    export_lines: DataFrame,
    out_dir: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> tuple[Study, DataFrame]:
    """Run the study on a CSV export, which needs no movie catalogue, and also return the quarantined lines."""
    _, quarantine = split_export(export_lines, f"{out_dir}/sets", fraction, seed)
    return _run_from_stored_splits(export_lines.sparkSession, out_dir), quarantine


def reconcile_input_lines(study: Study, quarantine: DataFrame) -> DataFrame:
    """Return each input line's `status`, its ids and rating if it was used, and its prediction if it has one."""
    null_prediction = lit(None).cast("double")
    dfs = [
        study.sets.training.withColumns(
            {"status": lit("training"), "pred": null_prediction}
        ),
        study.predictions.scored.withColumn("status", lit("validation")),
        quarantine.withColumn("pred", null_prediction),
    ]
    return union_all(
        df.select("line_id", "status", "user_id", "movie_id", "rating", "pred")
        for df in dfs
    )


def _run_from_stored_splits(spark: SparkSession, out_dir: str) -> Study:
    splits = load_splits(spark, f"{out_dir}/sets")
    with scratch_scope():
        fitted = fit_training_set(splits.training)
        report, predictions = run_concurrently(
            spark,
            lambda: report_on_sets(splits, f"{out_dir}/report", fitted),
            lambda: export_from_sets(splits, f"{out_dir}/predictions", fitted.effects),
        )
    return Study(splits, report, predictions)
