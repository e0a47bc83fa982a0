"""Fit movie and user effects jointly by backfitting, so that movie effects are adjusted for user bias."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from ratewright.models.alternating import Refit, alternate
from ratewright.models.effects import compute_global_mean
from ratewright.operators.reshape import union_labelled
from ratewright.operators.tallies import rated

DEFAULT_ITERATIONS = 10


def backfit(ratings_df: DataFrame, sweeps: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Return the rating count `n` and fitted `effect` for each `kind` (movie or user) and `entity_id`.

    User effects are initialized to 0. Each of the `sweeps` iterations sets every movie effect to its mean
    residual with user effects held fixed, then does the same for users with movie effects held fixed.
    """
    centered_df = rated(ratings_df).select(
        "user_id",
        "movie_id",
        (col("rating") - compute_global_mean(ratings_df)).alias("deviation"),
    )

    def compute_residuals(
        effects: np.ndarray, deviations: np.ndarray
    ) -> list[np.ndarray]:
        return [deviations - effects[:, 0], np.ones(len(deviations))]

    def compute_mean_and_count(sums: np.ndarray) -> np.ndarray:
        return np.column_stack([sums[:, 0] / sums[:, 1], sums[:, 1]])

    movie_weights_df, user_weights_df = alternate(
        centered_df,
        lambda _: array(lit(0.0)),
        Refit(1, 2, compute_residuals, compute_mean_and_count),
        sweeps,
    )
    effects_by_kind = {
        kind: weights_df.selectExpr(
            f"{kind}_id AS entity_id",
            "CAST(weights[1] AS BIGINT) AS n",
            "weights[0] AS effect",
        )
        for kind, weights_df in {
            "movie": movie_weights_df,
            "user": user_weights_df,
        }.items()
    }
    return union_labelled(effects_by_kind, "kind")
