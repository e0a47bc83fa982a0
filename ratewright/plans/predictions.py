"""Train the final model and export its predictions."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from ratewright.concurrency import run_concurrently
from ratewright.functions.draws import DEFAULT_SEED
from ratewright.functions.metrics import rmse
from ratewright.models.additive import (
    FINAL_MODEL,
    FittedEffects,
    fit,
    fit_from_aggregates,
)
from ratewright.models.store import load_model, save_model
from ratewright.operators.features import enrich
from ratewright.operators.holdout import (
    HOLDOUT_FRACTION,
    Split,
    split_holdout,
    repair_and_aggregate,
)
from ratewright.plans.ingest import write_raw_inputs
from ratewright.sources.csv_files import BLANK, write_csv
from ratewright.storage.parquet import write_table
from ratewright.storage.scratch import scratch_scope
from ratewright.storage.versions import VersionedDirectory

logger = logging.getLogger(__name__)


class PredictionExport(NamedTuple):
    """The reloaded predictions file, the validation rows with `pred`, and the RMSE (None if there are no rows)."""

    predictions: DataFrame
    scored: DataFrame
    rmse: float | None


def train_and_export(
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    out_dir: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> PredictionExport:
    """Ingest and split the raw lines, fit the final model, and publish `predictions.csv` and `metrics`."""
    with VersionedDirectory(
        rating_lines.sparkSession, out_dir
    ).publish() as version_dir:
        ratings, movies = write_raw_inputs(rating_lines, movie_lines, version_dir, seed)
        stats, validation = repair_and_aggregate(
            *split_holdout(ratings, ["line_id"], fraction, seed), movies
        )
        return _export_validation(
            fit_from_aggregates(stats, movies, [FINAL_MODEL]),
            validation,
            movies,
            version_dir,
        )


def export_from_sets(
    sets: Split, out_dir: str, fitted: FittedEffects | None = None
) -> PredictionExport:
    """Publish the same predictions and metrics as `train_and_export`, from stored splits with title and genres.

    Pass `fitted` to reuse a final model that is already fitted on the training set.
    """
    with VersionedDirectory(
        sets.training.sparkSession, out_dir
    ).publish() as version_dir:
        effects = (
            fitted.only(FINAL_MODEL)
            if fitted
            else fit(sets.training, None, [FINAL_MODEL])
        )
        return _export_validation(effects, sets.validation, None, version_dir)


def train_and_store(
    ratings: DataFrame,
    movies: DataFrame | None,
    model_dir: str,
    model: str = FINAL_MODEL,
) -> None:
    """Fit a model's effects and publish them at `model_dir`."""
    with scratch_scope():
        save_model(ratings.sparkSession, fit(ratings, movies, [model]), model_dir)


def score_and_export(
    df: DataFrame,
    movies: DataFrame,
    model_dir: str,
    out_dir: str,
    model: str = FINAL_MODEL,
) -> DataFrame:
    """Predict rows from a stored model and publish `predictions.csv`. A rating in the rows is ignored."""
    spark = df.sparkSession
    with VersionedDirectory(spark, out_dir).publish() as version_dir:
        scored = load_model(spark, model_dir).predict(
            enrich(df.drop("rating"), movies), model, movies
        )
        return _write_predictions(scored, version_dir)


def _export_validation(
    effects: FittedEffects,
    validation: DataFrame,
    movies: DataFrame | None,
    version_dir: str,
) -> PredictionExport:
    scored = write_table(
        effects.predict(validation, FINAL_MODEL, movies), f"{version_dir}/scored"
    )
    metrics = scored.agg(
        lit(FINAL_MODEL).alias("model"),
        count("*").alias("n"),
        rmse("pred").alias("rmse"),
    )
    predictions, metrics_row = run_concurrently(
        scored.sparkSession,
        lambda: _write_predictions(
            enrich(scored.drop("line_id", "rating"), movies), version_dir
        ),
        lambda: write_table(metrics, f"{version_dir}/metrics").first(),
    )
    logger.info(
        "RMSE of %s on %d validation ratings: %s",
        metrics_row.model,
        metrics_row.n,
        metrics_row.rmse,
    )
    return PredictionExport(predictions, scored, metrics_row.rmse)


def _write_predictions(scored: DataFrame, version_dir: str) -> DataFrame:
    return write_csv(
        scored.select(*scored.drop("pred").columns, "pred"),
        f"{version_dir}/predictions.csv",
        null=BLANK,
    )
