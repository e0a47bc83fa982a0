"""Select the best additive model on a holdout, refit it on all ratings, save it and score the test set."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from ratewright.concurrency import run_concurrently
from ratewright.functions.draws import DEFAULT_SEED
from ratewright.functions.metrics import rmse
from ratewright.models.additive import fit
from ratewright.models.evaluation import compare_after_repair
from ratewright.models.store import load_model, save_model
from ratewright.operators.holdout import (
    HOLDOUT_FRACTION,
    split_holdout,
    with_sampling_hash,
)
from ratewright.operators.tallies import rated
from ratewright.sources.csv_files import BLANK, write_csv
from ratewright.storage.parquet import write_table
from ratewright.storage.scratch import materialize
from ratewright.storage.versions import VersionedDirectory

# RMSEs that are equal when rounded to this many decimals are tied. Ties are broken by model name, ascending.
TIE_DECIMALS = 9


class Selection(NamedTuple):
    """All models' validation errors, a one-row `winner` summary with its test error, and the reloaded predictions."""

    comparison: DataFrame
    winner: DataFrame
    predictions: DataFrame


def select_and_publish(
    ratings: DataFrame,
    movies: DataFrame,
    test: DataFrame,
    out_dir: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Selection:
    """Publish `comparison`, `winner`, the refitted `model` and `predictions.csv` for the test rows, together.

    Only a model that predicts every validation row can win, and without such rows `mean` does. The test rows
    play no part in the choice or in either fit, so the winner's error on them is not optimistic.
    """
    spark = ratings.sparkSession
    with VersionedDirectory(spark, out_dir).publish() as version_dir:
        # Materialize so that each pass over either split does not rehash all ratings.
        hashed_ratings = materialize(with_sampling_hash(rated(ratings), seed))
        model_scores = compare_after_repair(
            *split_holdout(hashed_ratings, None, fraction, seed), movies
        )
        comparison = write_table(model_scores, f"{version_dir}/comparison")
        eligible = comparison.filter("rmse IS NOT NULL OR model = 'mean'")
        best = eligible.orderBy(F.round("rmse", TIE_DECIMALS), "model").first()
        save_model(spark, fit(ratings, movies, [best.model]), f"{version_dir}/model")

        scored = materialize(
            load_model(spark, f"{version_dir}/model").predict(test, best.model, movies)
        )
        best_model_columns = [
            lit(best.model).alias("model"),
            lit(best.rmse).cast("double").alias("validation_rmse"),
        ]
        test_metrics = scored.agg(
            *best_model_columns,
            count("*").alias("n_test"),
            count_if(isnull("pred")).alias("n_missing"),
            rmse("pred").alias("test_rmse"),
        )
        predictions = scored.select(
            *test.drop("rating").columns, *best_model_columns, "pred"
        )
        outputs = run_concurrently(
            spark,
            lambda: write_table(test_metrics, f"{version_dir}/winner"),
            lambda: write_csv(
                predictions, f"{version_dir}/predictions.csv", null=BLANK
            ),
        )
        return Selection(comparison, *outputs)
