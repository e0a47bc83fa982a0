"""Score test ratings with prediction intervals and report their coverage."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from ratewright.concurrency import run_concurrently
from ratewright.models.additive import BASELINE_MODEL, FINAL_MODEL, fit_from_aggregates
from ratewright.models.intervals import (
    COVERAGE_PERCENT,
    count_errors,
    coverage,
    compute_interval_margins,
    with_intervals,
)
from ratewright.models.leave_one_out import leave_one_out_with_support
from ratewright.operators.profiles import user_profiles
from ratewright.operators.tallies import TrainingStats, aggregate_ratings
from ratewright.storage.parquet import write_table
from ratewright.storage.scratch import materialize
from ratewright.storage.versions import VersionedDirectory


class Calibration(NamedTuple):
    """The published tables. Margins for another coverage level can be computed from `error_counts` alone."""

    error_counts: DataFrame
    margins: DataFrame
    predictions: DataFrame
    coverage: DataFrame


def predict_with_intervals(
    ratings: DataFrame,
    movies: DataFrame,
    test: DataFrame,
    out_dir: str,
    percent: int = COVERAGE_PERCENT,
    model: str = FINAL_MODEL,
) -> Calibration:
    """Publish a prediction and an interval for every test row, along with the empirical coverage on the test set.

    User profiles are built once and reused for calibration and prediction. Neither step uses test ratings.
    """
    spark = ratings.sparkSession
    with VersionedDirectory(spark, out_dir).publish() as version_dir:
        aggregates = run_concurrently(
            spark,
            lambda: materialize(aggregate_ratings(ratings, "movie_id")),
            lambda: materialize(user_profiles(ratings, movies), "user_id"),
        )
        stats = TrainingStats(*aggregates)
        loo_predictions = leave_one_out_with_support(ratings, movies, model, stats)
        error_counts = write_table(
            count_errors(loo_predictions), f"{version_dir}/error_counts"
        )
        margins = write_table(
            compute_interval_margins(error_counts, percent), f"{version_dir}/margins"
        )

        # The baseline model's tables supply the rating counts that determine each row's support bands.
        effects = fit_from_aggregates(stats, movies, [model, BASELINE_MODEL])
        pred = effects.prediction(model).alias("pred")
        scored = effects.attach(test, movies).select(
            *test.columns, "user_n", "movie_n", pred
        )
        predictions = write_table(
            with_intervals(scored, margins).drop("user_n", "movie_n"),
            f"{version_dir}/predictions",
        )
        return Calibration(
            error_counts,
            margins,
            predictions,
            write_table(coverage(predictions), f"{version_dir}/coverage"),
        )
