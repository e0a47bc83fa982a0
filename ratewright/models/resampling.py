"""Cross-validation and backtesting. All folds or years are fitted in the same passes over the ratings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    when,
)

from ratewright.functions.arrays import array_mean
from ratewright.functions.dates import review_year
from ratewright.functions.draws import DEFAULT_SEED, pair_fold
from ratewright.functions.genres import tags
from ratewright.functions.metrics import rmse
from ratewright.functions.stars import clip
from ratewright.operators.lookup import lookup_all
from ratewright.operators.profiles import partition_stats_by_user, collect_tag_map
from ratewright.operators.tallies import rated, aggregate_ratings, mean_from_stats
from ratewright.storage.scratch import materialize

FOLDS = 10

# Tags are never empty, so the empty string is a safe sentinel for all of a user's ratings.
_ANY_TAG = ""


def cross_validate(
    ratings: DataFrame,
    movies: DataFrame,
    n_folds: int = FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the per-`fold` RMSE of the movie + user baseline and the final model, each fitted on the other folds.

    Both are evaluated on the `n_scored` of the fold's `n` ratings whose user and movie appear in another fold.
    Each movie, user and (user, tag) pair gets an array of out-of-fold means, where element k excludes fold k.
    A rating carries only its own fold's movie mean into the user join, and the per-user arrays are not reshuffled.
    """
    valid_ratings = rated(ratings).select("user_id", "movie_id", "rating")
    df = materialize(valid_ratings.withColumn("fold", pair_fold(n_folds, seed)))
    oof_means = array(
        *[expr(f"avg(rating) FILTER (WHERE fold != {fold})") for fold in range(n_folds)]
    )
    mu = get(lit(df.agg(oof_means).first()[0]).cast("array<double>"), col("fold"))
    movie_lookups = [
        (
            materialize(df.groupBy("movie_id").agg(oof_means.alias("movie_means"))),
            "movie_id",
        ),
        (movies.select("movie_id", "genres"), "movie_id"),
    ]
    oof_movie_mean = expr("get(movie_means, fold) AS movie_mean")
    df = materialize(
        lookup_all(df, movie_lookups).select(*df.columns, "genres", oof_movie_mean)
    )
    movie_mean = col("movie_mean")
    user_mean = expr(f"get(tastes['{_ANY_TAG}'].means, fold)")
    tag_means = expr(
        "array_compact(transform(tags, tag -> get(tastes[tag].means, fold)))"
    )
    return (
        lookup_all(
            df, [(_out_of_fold_tag_means(df, n_folds), "user_id")], in_place="user_id"
        )
        .withColumn("tags", tags())
        .withColumns(
            {"baseline": clip(movie_mean + user_mean - mu), "tag_means": tag_means}
        )
        .withColumn(
            "final",
            when(
                isnotnull("baseline"),
                movie_mean + array_mean("tag_means", lambda m: m - mu),
            ),
        )
        .groupBy("fold")
        .agg(
            count("*").alias("n"),
            count("baseline").alias("n_scored"),
            rmse("baseline").alias("rmse_movie_user"),
            rmse(clip("final")).alias("rmse_final"),
        )
    )


def backtest_by_year(ratings: DataFrame) -> DataFrame:
    """Return the RMSE per `review_yr` of the movie + user baseline fitted on the `n_train` ratings of prior years.

    It is evaluated on the `n_scored` of the year's `n` ratings whose user and movie have ratings in prior years.
    """
    timestamped = rated(ratings).filter("ts IS NOT NULL")
    df = timestamped.select(
        "user_id", "movie_id", "rating", review_year().alias("review_yr")
    )
    lookups = [
        (
            materialize(_prior_year_stats(df, "movie_mean", "movie_id").drop("n")),
            ["movie_id", "review_yr"],
        ),
        (
            materialize(_prior_year_stats(df, "user_mean", "user_id").drop("n")),
            ["user_id", "review_yr"],
        ),
    ]
    # Small enough to broadcast: one row per calendar year.
    global_stats = broadcast(_prior_year_stats(df, "mu"))
    return (
        lookup_all(df, lookups)
        .join(global_stats, "review_yr", "left")
        .withColumn("pred", clip(expr("movie_mean + user_mean - mu")))
        .groupBy("review_yr", coalesce("n", lit(0)).alias("n_train"))
        .agg(
            count("*").alias("n"),
            count("pred").alias("n_scored"),
            rmse("pred").alias("rmse"),
        )
    )


def _out_of_fold_tag_means(df: DataFrame, n_folds: int) -> DataFrame:
    mean_exprs = [
        f"sum(total) FILTER (WHERE fold != {k}) / sum(n) FILTER (WHERE fold != {k})"
        for k in range(n_folds)
    ]
    return (
        partition_stats_by_user(df, None, "fold")
        .withColumn("genre", explode(array_append(tags(), _ANY_TAG)))
        .groupBy("user_id", "genre")
        .agg(array(*map(expr, mean_exprs)).alias("means"))
        .groupBy("user_id")
        .agg(collect_tag_map("means").alias("tastes"))
    )


def _prior_year_stats(df: DataFrame, mean_col: str, *keys: str) -> DataFrame:
    """Return the count `n` and mean of prior years' ratings per group and year, omitting rows with no history."""
    prior_years = (
        Window.partitionBy(*keys)
        .orderBy("review_yr")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        aggregate_ratings(df, *keys, "review_yr")
        .withColumns(
            {column: F.sum(column).over(prior_years) for column in ("n", "total")}
        )
        .filter("n > 0")
        .select(*keys, "review_yr", "n", mean_from_stats().alias(mean_col))
    )
