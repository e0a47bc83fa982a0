"""Evaluate models on held-out ratings. Each function scores all its models in a single pass over the test set."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from ratewright.functions.ages import bucketize
from ratewright.functions.dates import review_year
from ratewright.functions.metrics import error, rmse, squared_error
from ratewright.functions.stars import MAX_STARS, clip
from ratewright.models.additive import (
    ALL_MODELS,
    BASELINE_MODEL,
    FINAL_MODEL,
    FittedEffects,
    fit,
    fit_from_aggregates,
    term_column,
)
from ratewright.models.effects import mean_taste_effect, shrink_effect
from ratewright.operators.holdout import repair_and_aggregate
from ratewright.operators.reshape import aggregate_cases, stack
from ratewright.operators.tallies import rated, sum_counts_where
from ratewright.storage.scratch import materialize

# Buckets for a user's training rating count, as label -> inclusive upper bound.
ACTIVITY_BANDS = {"0": 0, "1-9": 9, "10-99": 99, "100+": float("inf")}
PENALTIES = (0, 1, 2, 5, 10, 20)
# Floating-point tolerance: a prediction this close to a bound still counts as in range.
RANGE_TOLERANCE = 1e-9


def compare_models(
    training: DataFrame,
    validation: DataFrame,
    movies: DataFrame,
    models: Sequence[str] = ALL_MODELS,
) -> DataFrame:
    """Fit the models on `training` and evaluate them on `validation`; see `score_models`."""
    return score_models(fit(training, movies, models), validation, movies, models)


def compare_after_repair(
    training: DataFrame,
    holdout: DataFrame,
    movies: DataFrame,
    models: Sequence[str] = ALL_MODELS,
) -> DataFrame:
    """Compare models as in `compare_models`, after moving holdout rows with an unseen user or movie into training."""
    training_stats, validation = repair_and_aggregate(
        training, holdout, movies, review_year().alias("review_yr")
    )
    return score_models(
        fit_from_aggregates(training_stats, movies, models), validation, movies, models
    )


def score_models(
    effects: FittedEffects,
    validation: DataFrame,
    movies: DataFrame | None,
    models: Sequence[str],
) -> DataFrame:
    """Return one row per `model` with its error on the `n` rated validation rows.

    `n_missing` counts rows with a missing model term, and `rmse_scored` is the RMSE on the remaining rows. `rmse` is
    null if any predictions are missing, so a model cannot rank higher by skipping rows that are hard to predict.
    """
    squared_errors = effects.attach(rated(validation), movies).select(
        [squared_error(effects.prediction(model)).alias(model) for model in models]
    )
    metrics = {
        model: expr(
            f"struct(count(*) AS n, count(`{model}`) AS n_scored, sqrt(avg(`{model}`)) AS rmse_scored)"
        )
        for model in models
    }
    return aggregate_cases(squared_errors, metrics, "model").selectExpr(
        "model",
        "n",
        "n - n_scored AS n_missing",
        "rmse_scored",
        "IF(n_scored = n, rmse_scored, NULL) AS rmse",
    )


def rank_models(comparison: DataFrame) -> DataFrame:
    """Add a rank column `place` and sort by it: ascending `rmse`, nulls last, ties broken by model name."""
    rank_window = Window.orderBy(asc_nulls_last("rmse"), "model")
    return comparison.withColumn("place", row_number().over(rank_window)).orderBy(
        "place"
    )


def errors_by_tag(training: DataFrame, test: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the final model's `n`, `rmse` and `bias` (mean of prediction minus rating) per tag."""
    effects = fit(training, movies, [FINAL_MODEL])
    return (
        effects.attach(rated(test), movies)
        .filter(term_column("movie").isNotNull())
        .withColumn("pred", effects.prediction(FINAL_MODEL))
        .withColumn("genre", explode("tags"))
        .groupBy("genre")
        .agg(
            count("*").alias("n"),
            rmse("pred").alias("rmse"),
            avg(error("pred")).alias("bias"),
        )
    )


def errors_by_activity(
    training: DataFrame, test: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute the RMSE of the final model and of the movie-only model per user activity `band`."""
    effects = fit(training, movies, [FINAL_MODEL, "user"])
    return (
        effects.attach(rated(test), movies)
        .filter(term_column("movie").isNotNull())
        .groupBy(bucketize(coalesce("user_n", lit(0)), ACTIVITY_BANDS).alias("band"))
        .agg(
            count("*").alias("n"),
            rmse(effects.prediction(FINAL_MODEL)).alias("rmse_final"),
            rmse(effects.prediction("movie")).alias("rmse_movie"),
        )
    )


def audit_range(
    training: DataFrame, test: DataFrame, movies: DataFrame, models: Mapping[str, str]
) -> DataFrame:
    """For each labelled model, count raw predictions outside [0, 5] and compute the raw, capped and clamped RMSE."""
    effects = fit(training, movies, models.values())
    raw_predictions = effects.attach(rated(test), movies).select(
        "rating",
        *[
            effects.raw_prediction(model).alias(label)
            for label, model in models.items()
        ],
    )
    metrics = {
        label: struct(
            count(label).alias("n"),
            count_if(col(label) > MAX_STARS + RANGE_TOLERANCE).alias("n_above"),
            count_if(col(label) < -RANGE_TOLERANCE).alias("n_below"),
            rmse(label).alias("rmse_raw"),
            rmse(clip(label)).alias("rmse_capped"),
            rmse(clip(label, lower=0.0)).alias("rmse_clamped"),
        )
        for label in models
    }
    return aggregate_cases(raw_predictions, metrics, "model")


def compare_training_datasets(
    training_sets: Mapping[str, DataFrame], test: DataFrame
) -> DataFrame:
    """Fit the movie + user baseline on each training set and evaluate on the test rows that every fit can predict."""
    scored = rated(test).select("user_id", "movie_id", "rating")
    training_sizes = {}
    for label, training in training_sets.items():
        effects = fit(training, models=[BASELINE_MODEL])
        training_sizes[label] = (
            effects.tables["movie"].agg(sum_counts_where()).first()[0]
        )
        scored = materialize(
            effects.predict(scored, BASELINE_MODEL).withColumnRenamed("pred", label)
        )

    scored_by_all = reduce(and_, [isnotnull(label) for label in training_sizes])
    metrics = {
        label: struct(
            lit(size).cast("long").alias("n_train"),
            count_if(isnull(label)).alias("n_missing"),
            count_if(scored_by_all).alias("n_common"),
            rmse(when(scored_by_all, col(label))).alias("rmse"),
        )
        for label, size in training_sizes.items()
    }
    return aggregate_cases(scored, metrics, "training_set")


def tune_shrinkage(
    training: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    penalties: Sequence[int] = PENALTIES,
) -> DataFrame:
    """Compute the final model's `rmse` for each shrinkage `penalty`; `is_best` flags the lowest."""
    effects = fit(training, movies, [FINAL_MODEL])
    predictions = {
        penalty: [
            effects.mu
            + shrink_effect(term_column("movie"), col("movie_n"), penalty)
            + mean_taste_effect("matched", penalty)
        ]
        for penalty in penalties
    }
    return (
        effects.attach(rated(test), movies)
        .filter(term_column("movie").isNotNull())
        .select("rating", stack(predictions, "penalty", "raw"))
        .groupBy("penalty")
        .agg(count("*").alias("n"), rmse(clip("raw")).alias("rmse"))
        .withColumn(
            "is_best", row_number().over(Window.orderBy("rmse", "penalty")) == 1
        )
    )


def estimate_gain_uncertainty(
    training: DataFrame, test: DataFrame, movies: DataFrame
) -> DataFrame:
    """Estimate the RMSE of the baseline and final models and their difference (`gain`), with standard errors.

    By the delta method, an RMSE has about the same variance as the mean of squared error / (2 * RMSE). The variances
    and covariance of the squared errors therefore take a single pass, where a bootstrap would need hundreds.
    """
    effects = fit(training, movies, [BASELINE_MODEL, FINAL_MODEL])
    moments = (
        effects.attach(rated(test), movies)
        .filter(term_column("movie").isNotNull() & term_column("user").isNotNull())
        .select(
            squared_error(effects.prediction(BASELINE_MODEL)).alias("a"),
            squared_error(effects.prediction(FINAL_MODEL)).alias("b"),
        )
        .selectExpr(
            "count(*) AS n",
            "sqrt(avg(a)) AS rmse_a",
            "sqrt(avg(b)) AS rmse_b",
            "coalesce(try_divide(var_samp(a), 4 * avg(a)), 0) AS var_a",
            "coalesce(try_divide(var_samp(b), 4 * avg(b)), 0) AS var_b",
            "coalesce(try_divide(covar_samp(a, b), 4 * sqrt(avg(a) * avg(b))), 0) AS cov",
        )
        .filter("n > 0")
    )
    metrics = {
        BASELINE_MODEL: ["rmse_a", "var_a"],
        "final": ["rmse_b", "var_b"],
        "gain": [expr("rmse_a - rmse_b"), expr("greatest(var_a + var_b - 2 * cov, 0)")],
    }
    return moments.select(
        "n", stack(metrics, "measure", "estimate", "variance")
    ).selectExpr("measure", "n", "estimate", "sqrt(variance / n) AS std_error")
