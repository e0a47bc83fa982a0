"""Linear regression models on fitted effects and on movie catalogue features."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    isnull,
    lit,
    unwrap_udt,
    when,
)

from ratewright.functions.genres import SEPARATOR, tags
from ratewright.functions.titles import release_year
from ratewright.models.additive import fit, term_column
from ratewright.models.sparse import index_features, sparse_vector
from ratewright.operators.lookup import lookup
from ratewright.operators.tallies import rated, aggregate_ratings, mean_from_stats
from ratewright.sizing import create_local_df
from ratewright.storage.scratch import materialize, scratch_scope

WEIGHTED_TERMS = ("movie", "user", "genre_mean", "taste_mean")
RIDGE_PENALTY = 1.0
# A ridge fit has converged when no feature's mean residual, net of its penalty, exceeds this value (in stars).
RIDGE_TOLERANCE = 1e-11
MAX_REFINEMENTS = 10
# Principal components with less variance than this are treated as floating-point noise.
MIN_VARIANCE = 1e-13
# Tags are never empty, so the empty string is a safe name for the constant intercept feature.
_INTERCEPT = ""


def fit_effect_weights(
    training: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    terms: Sequence[str] = WEIGHTED_TERMS,
) -> DataFrame:
    """Fit a least-squares `weight` for the intercept and each term on the `n` test rows with a known user and movie.

    The covariance matrix of the terms and the rating, with one row per term, is computed in a single pass.
    """
    examples = (
        fit(training, movies, [*terms, "movie", "user"])
        .attach(rated(test), movies)
        .filter(term_column("movie").isNotNull() & term_column("user").isNotNull())
        .select(
            "rating",
            *[
                coalesce(term_column(name), lit(0.0)).alias(f"x{k}")
                for k, name in enumerate(terms)
            ],
        )
    )
    columns = examples.columns
    n, means, covariances = examples.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({a})' for a in columns)})",
        f"array({', '.join(f'covar_pop({min(a, b)}, {max(a, b)})' for a in columns[1:] for b in columns)})",
    ).first()

    rows = []
    if n:
        cov_matrix = np.reshape(covariances, (len(terms), len(columns)))
        eigvals, eigvecs = np.linalg.eigh(cov_matrix[:, 1:])
        nonzero = eigvals > MIN_VARIANCE
        coefficients = eigvecs[:, nonzero] @ (
            eigvecs[:, nonzero].T @ cov_matrix[:, 0] / eigvals[nonzero]
        )
        weights = [means[0] - coefficients @ means[1:], *coefficients]
        rows = [
            (name, n, float(weight))
            for name, weight in zip(["intercept", *terms], weights, strict=True)
        ]
    return create_local_df(
        test.sparkSession, rows, "term string, n bigint, weight double"
    )


def predict_movie_means(
    ratings: DataFrame, movies: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Predict each catalogue movie's mean rating from its tags and release decade, as `movie_id`, `n` and `pred`.

    Fits a ridge regression with one example per rated movie, minimising the squared errors plus a positive
    `penalty` times the squared weights. The intercept is not regularised. MLlib solves low-dimensional problems
    directly but high-dimensional ones only approximately, so the fit is always checked and iteratively refined
    to `RIDGE_TOLERANCE`.
    """
    with scratch_scope() as retain:
        df = materialize(_build_ridge_rows(ratings, movies, penalty))
        for _ in range(MAX_REFINEMENTS):
            bias = df.filter("n > 0").agg(avg(col("label") - col("pred"))).first()[0]
            df = df.withColumn(
                "pred", col("pred") + when(isnull("axis"), lit(bias)).otherwise(0.0)
            )
            gradients = materialize(_ridge_gradients(df))
            if gradients.filter(
                F.abs("slope") > RIDGE_TOLERANCE * col("support")
            ).isEmpty():
                return retain(df.filter("axis IS NULL").select("movie_id", "n", "pred"))
            df = materialize(_ridge_step(df, gradients))
    raise ArithmeticError(
        f"the ridge fit has not converged after {MAX_REFINEMENTS} refinements"
    )


def _build_ridge_rows(
    ratings: DataFrame, movies: DataFrame, penalty: float
) -> DataFrame:
    """Express the ridge problem as weighted least squares on augmented data.

    There is one row per movie, plus one penalty row per non-intercept feature (`axis`) that shrinks its
    coefficient towards 0. `pred` holds each row's prediction under the current coefficients.
    """
    # Tags never contain the separator, so the prefix keeps decade features from colliding with tags.
    decade = concat(lit(SEPARATOR), floor(release_year() / 10).cast("string"))
    movie_features = materialize(
        movies.join(aggregate_ratings(ratings, "movie_id"), "movie_id", "left").select(
            "movie_id",
            coalesce("n", lit(0)).alias("n"),
            mean_from_stats().alias("label"),
            explode(
                array_compact(concat(tags(), array(decade, lit(_INTERCEPT))))
            ).alias("mark"),
        )
    )
    vocab = index_features(movie_features.filter("n > 0"), "mark")
    features = sparse_vector(max(1, vocab.count())).alias("features")
    vocab = vocab.withColumn("value", lit(1.0))
    movie_rows = (
        lookup(movie_features, vocab, "mark")
        .groupBy("movie_id", "n", "label")
        .agg(features)
    )
    penalty_rows = (
        vocab.filter(col("mark") != _INTERCEPT)
        .groupBy("axis")
        .agg(features, lit(0.0).alias("label"))
    )
    return (
        movie_rows.withColumn("weight", (col("n") > 0).cast("double"))
        .unionByName(
            penalty_rows.withColumn("weight", lit(float(penalty))),
            allowMissingColumns=True,
        )
        .withColumn("pred", lit(0.0))
    )


def _ridge_gradients(df: DataFrame) -> DataFrame:
    """Return each feature's weighted residual sum (`slope`, 0 at the optimum) and total row weight (`support`)."""
    return (
        df.filter("weight > 0")
        .withColumn("axis", explode(unwrap_udt("features")["indices"]))
        .groupBy("axis")
        .agg(
            expr("sum(weight * (label - pred)) AS slope"),
            F.sum("weight").alias("support"),
        )
    )


def _ridge_step(df: DataFrame, gradients: DataFrame) -> DataFrame:
    """Run one refinement step, adding the correction that cancels the gradients to `pred`.

    The labels are derived from the gradients alone, so the solver's relative tolerance applies to the remaining error.
    """
    targets = lookup(df.filter("weight > 0"), gradients, "axis").withColumn(
        "label", expr("nvl(slope / weight, 0)")
    )
    solver = LinearRegression(
        weightCol="weight", fitIntercept=False, tol=1e-14, maxIter=1000
    )
    return (
        solver.fit(targets)
        .transform(df)
        .withColumn("pred", expr("pred + prediction"))
        .drop("prediction")
    )
