"""Partial pooling of user-tag effects: estimate signal and noise variance per tag and shrink each effect accordingly.

A user's mean rating for a tag has four components: user bias, the quality of that tag's movies, the user's preference
(taste), and sampling noise. Subtracting the user's overall mean gives a gap without the first, and subtracting the mean
gap across users removes the second. The noise variance of the gaps is derived from the variance of the underlying
ratings, and the remainder is attributed to taste. Each gap is then scaled by the fraction of its variance due to taste
(empirical Bayes; Efron and Morris, 1975). There are no hyperparameters to tune, so no holdout set is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode_outer, first, lit, try_divide, when

from ratewright.concurrency import run_concurrently
from ratewright.models.additive import FittedEffects
from ratewright.models.effects import totals_to_effects, compute_pooled_mean
from ratewright.operators.lookup import lookup
from ratewright.operators.profiles import collect_tag_map, user_profiles
from ratewright.operators.tallies import rated, aggregate_by_tag
from ratewright.storage.scratch import materialize

POOLED_MODEL = "movie+user+taste_mean"


def taste_variances(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate variance components per tag (`genre`), over the `n_users` who have ratings both with and without it.

    `mean_gap` is the average difference between their tag means and overall means. `noise_variance` is the within-user
    variance of the tag's ratings, pooled over all users, and null if no user has at least two. `taste_variance` is the
    gap variance not explained by that noise. `ratings_needed` is their ratio: the rating count at which taste accounts
    for half of a gap's variance, for a user with many other ratings. It is null if `taste_variance` is zero or null.
    """
    variances = _estimate_variances(*_materialize_stats(ratings, movies), movies)
    return variances.withColumn(
        "ratings_needed", try_divide("noise_variance", "taste_variance")
    )


def fit_pooled(ratings: DataFrame, movies: DataFrame) -> FittedEffects:
    """Fit the effects of `POOLED_MODEL`. The result can be saved and used like any other fit.

    The movie and user effects are not shrunk. A taste effect is added on top of both, so it is 0 for a tag that
    appears on all of the user's ratings, and for a tag without `taste_variance`.
    """
    movie_stats, profiles = _materialize_stats(ratings, movies)
    mu, variances = run_concurrently(
        ratings.sparkSession,
        lambda: compute_pooled_mean(movie_stats),
        lambda: materialize(_estimate_variances(movie_stats, profiles, movies)),
    )
    weight = F.expr(
        "try_divide(taste_variance, taste_variance + noise_variance * noise_share)"
    )
    effect = coalesce(weight * F.expr("gap - mean_gap"), lit(0.0))
    user_aggs = first("own_n").alias("n"), first("own_total").alias("total")
    pooled_profiles = (
        lookup(_tag_mean_gaps(profiles), variances, "genre")
        .withColumn("effect", effect)
        .groupBy("user_id")
        .agg(*user_aggs, collect_tag_map("n", "effect").alias("tastes"))
    )
    stats_tables = {
        "movie": movie_stats.drop("squares"),
        "user": profiles.drop("tastes"),
        "taste": pooled_profiles,
    }
    return FittedEffects(
        mu, {name: totals_to_effects(table, mu) for name, table in stats_tables.items()}
    )


def _materialize_stats(ratings: DataFrame, movies: DataFrame) -> list[DataFrame]:
    """Materialize the movie aggregates, including the sum of `squares`, and the user profiles, bucketed by user."""
    agg_exprs = (
        "count(*) AS n",
        "sum(rating) AS total",
        "sum(rating * rating) AS squares",
    )
    return run_concurrently(
        ratings.sparkSession,
        lambda: materialize(
            rated(ratings).groupBy("movie_id").agg(*map(F.expr, agg_exprs))
        ),
        lambda: materialize(user_profiles(ratings, movies), "user_id"),
    )


def _tag_mean_gaps(profiles: DataFrame) -> DataFrame:
    """Return each user's overall and per-tag stats, the `gap` between their means, and its `noise_share`.

    `noise_share` is the gap's sampling variance as a fraction of the variance of a single rating.
    """
    user_stats = profiles.withColumnsRenamed({"n": "own_n", "total": "own_total"})
    user_tags = user_stats.select(
        "user_id", "own_n", "own_total", explode_outer("tastes").alias("genre", "taste")
    )
    # The tag's ratings are a subset of the user's ratings, so the sampling errors of the two means are correlated.
    gap_exprs = {
        "gap": "total / n - own_total / own_n",
        "noise_share": "1 / n - 1 / own_n",
    }
    gap_columns = {
        name: when(F.expr("n < own_n"), F.expr(expr))
        for name, expr in gap_exprs.items()
    }
    return user_tags.select("*", "taste.*").drop("taste").withColumns(gap_columns)


def _estimate_variances(
    movie_stats: DataFrame, profiles: DataFrame, movies: DataFrame
) -> DataFrame:
    agg_exprs = (
        "count(gap) AS n_users",
        "avg(gap) AS mean_gap",
        "var_samp(gap) AS gap_variance",
        "avg(noise_share) AS noise_share",
        "sum(n - 1) AS degrees",
        "sum(total * total / n) AS explained",
    )
    gap_stats = _tag_mean_gaps(profiles).groupBy("genre").agg(*map(F.expr, agg_exprs))
    sum_of_squares = aggregate_by_tag(
        movie_stats.selectExpr("movie_id", "n", "squares AS total"), movies
    )
    excess_variance = F.expr("gap_variance - noise_variance * noise_share")
    # Clamp to zero: a difference this small is floating-point error between two equal variances.
    taste_variance = when(excess_variance < 1e-12, 0.0).otherwise(excess_variance)
    return (
        gap_stats.join(sum_of_squares.selectExpr("genre", "total AS squares"), "genre")
        .withColumn(
            "noise_variance",
            F.expr("try_divide(greatest(squares - explained, 0), degrees)"),
        )
        .select(
            "genre",
            "n_users",
            "mean_gap",
            "noise_variance",
            taste_variance.alias("taste_variance"),
        )
    )
