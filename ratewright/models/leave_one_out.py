"""Exact leave-one-out predictions and errors, from a single fit.

Every effect is a mean, so ratings can be excluded from a fit by subtracting them from the counts and sums. All of
a user's ratings of a movie are left out together, since a repeated rating would otherwise leak the target.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sqrt, struct, try_divide, when

from ratewright.concurrency import run_concurrently
from ratewright.functions.arrays import array_mean, array_sum
from ratewright.functions.genres import tags
from ratewright.functions.stars import clip
from ratewright.models.additive import ALL_MODELS, FINAL_MODEL, parse_model_terms
from ratewright.models.effects import matched_taste_entries
from ratewright.operators.lookup import lookup_all
from ratewright.operators.profiles import user_profiles
from ratewright.operators.reshape import aggregate_cases
from ratewright.operators.salting import Salting
from ratewright.operators.tallies import (
    TrainingStats,
    sum_counts_where,
    aggregate_ratings,
    mean_from_stats,
    to_unit_stats,
)
from ratewright.sizing import partition_by
from ratewright.storage.scratch import materialize

TERMS = ("movie", "user", "taste_sum", "taste_mean")
MODELS = tuple(
    model for model in ALL_MODELS if set(parse_model_terms(model)) <= set(TERMS)
)


def leave_one_out_predictions(
    ratings: DataFrame, movies: DataFrame, model: str = FINAL_MODEL
) -> DataFrame:
    """Return each user-movie pair's rating count `n`, `mean_rating`, and `pred` from a fit on all other ratings.

    `pred` is null if that fit is missing a term, e.g. for a movie that no other user has rated.
    """
    return leave_one_out_with_support(ratings, movies, model).drop("user_n", "movie_n")


def leave_one_out_with_support(
    ratings: DataFrame,
    movies: DataFrame,
    model: str = FINAL_MODEL,
    training_stats: TrainingStats | None = None,
) -> DataFrame:
    """Return `leave_one_out_predictions` plus `user_n` and `movie_n`, the remaining user and movie rating counts.

    Pass `training_stats` to reuse movie aggregates and user profiles already computed from these ratings.
    """
    pred = _prediction("left_out", model).alias("pred")
    support = [expr(f"of_{entity}.n - n AS {entity}_n") for entity in ("user", "movie")]
    pairs = _pair_terms(ratings, movies, training_stats)
    return pairs.select(
        "user_id",
        "movie_id",
        "n",
        mean_from_stats().alias("mean_rating"),
        pred,
        *support,
    )


def evaluate_leave_one_out(
    ratings: DataFrame, movies: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Return one row per `model`, evaluated on all `n` ratings, of which `n_missing` have no leave-one-out prediction.

    `rmse_left_out` is the RMSE on the remaining ratings, and `rmse_fitted` is the in-sample RMSE on the same ratings.
    Their difference, `optimism`, is how much the training error underestimates the out-of-sample error.
    """

    def build_metrics(model: str) -> Column:
        loo_pred = _prediction("left_out", model)
        fitted_pred = when(loo_pred.isNotNull(), _prediction("fitted", model))
        return struct(
            sum_counts_where().alias("n"),
            sum_counts_where(loo_pred.isNull()).alias("n_missing"),
            _rmse(loo_pred).alias("rmse_left_out"),
            _rmse(fitted_pred).alias("rmse_fitted"),
        )

    metrics = {model: build_metrics(model) for model in models}
    errors = aggregate_cases(_pair_terms(ratings, movies), metrics, "model")
    return errors.withColumn("optimism", col("rmse_left_out") - col("rmse_fitted"))


def _pair_terms(
    ratings: DataFrame, movies: DataFrame, training_stats: TrainingStats | None = None
) -> DataFrame:
    """Return each user-movie pair's aggregates, with the model terms of the full fit and of the fit excluding it."""
    movie_stats, profiles = training_stats or run_concurrently(
        ratings.sparkSession,
        lambda: materialize(aggregate_ratings(ratings, "movie_id")),
        lambda: user_profiles(ratings, movies),
    )
    n, total = movie_stats.agg(F.sum("n"), F.sum("total")).first()
    global_stats = struct(lit(n or 0).alias("n"), lit(total or 0.0).alias("total"))
    pairs = _aggregate_pairs(ratings)
    lookup_tables = [
        (
            movie_stats.select("movie_id", struct("n", "total").alias("of_movie")),
            "movie_id",
        ),
        (movies.select("movie_id", tags().alias("tags")), "movie_id"),
        (
            profiles.select("user_id", struct("n", "total").alias("of_user"), "tastes"),
            "user_id",
        ),
    ]
    joined = lookup_all(
        pairs, lookup_tables, like=ratings, in_place="user_id", bounded=True
    )
    return joined.withColumn("matched", matched_taste_entries()).select(
        *pairs.columns,
        "of_movie",
        "of_user",
        _leave_one_out_terms(global_stats, lit(0), lit(0.0)).alias("fitted"),
        _leave_one_out_terms(global_stats, col("n"), col("total")).alias("left_out"),
    )


def _aggregate_pairs(ratings: DataFrame) -> DataFrame:
    """Aggregate `n`, `total` and the sum of `squares` per user-movie pair.

    Few pairs repeat, so map-side aggregation would hold a whole input split in memory without reducing it.
    Only hot keys are pre-aggregated. The rest are shuffled first, into partitions sized according to the input.
    """
    pair_keys = ["user_id", "movie_id"]

    def sum_by_pair(stats: DataFrame) -> DataFrame:
        return stats.groupBy(*pair_keys).agg(
            *[F.sum(name).alias(name) for name in ("n", "total", "squares")]
        )

    row_stats = to_unit_stats(ratings, *pair_keys).withColumn(
        "squares", expr("total * total")
    )
    salting = Salting.measure(ratings, pair_keys)
    if salting.hot_hashes:
        row_stats = row_stats.filter(~salting.is_hot()).unionByName(
            sum_by_pair(row_stats.filter(salting.is_hot()))
        )
    return sum_by_pair(partition_by(row_stats, *pair_keys))


def _leave_one_out_terms(
    global_stats: Column, excluded_n: Column, excluded_total: Column
) -> Column:
    """Build a struct of `mu` and the `TERMS` after subtracting the excluded ratings from each aggregate."""

    def mean(stats: Column) -> Column:
        return try_divide(stats["total"] - excluded_total, stats["n"] - excluded_n)

    def effect(stats: Column) -> Column:
        return mean(stats) - mean(global_stats)

    remaining_entries = F.filter("matched", lambda entry: entry["n"] > excluded_n)
    return struct(
        mean(global_stats).alias("mu"),
        effect(col("of_movie")).alias("movie"),
        effect(col("of_user")).alias("user"),
        array_sum(remaining_entries, effect).alias("taste_sum"),
        array_mean(remaining_entries, effect).alias("taste_mean"),
    )


def _prediction(terms_col: str, model: str) -> Column:
    if not set(parse_model_terms(model)) <= set(TERMS):
        raise ValueError(f"{model} has terms beside {list(TERMS)}")
    return clip(
        sum(
            (col(terms_col)[name] for name in parse_model_terms(model)),
            col(terms_col)["mu"],
        )
    )


def _rmse(pred: Column) -> Column:
    """Aggregate RMSE over pairs. Each contributes `n` times its mean's squared error, plus its squared deviations."""
    pair_squared_error = col("n") * F.pow(pred - mean_from_stats(), 2) + expr(
        "squares - total * total / n"
    )
    return sqrt(
        try_divide(F.sum(pair_squared_error), sum_counts_where(pred.isNotNull()))
    )
