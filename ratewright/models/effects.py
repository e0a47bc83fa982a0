"""Rating effects: the deviation of a group's mean rating from the global mean `mu`.

Effects are marginal: each is fitted independently, without controlling for the others and without shrinkage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    explode_outer,
    expr,
    lit,
    struct,
    transform_values,
)

from ratewright.concurrency import run_concurrently
from ratewright.functions import ColumnOrName
from ratewright.functions.arrays import array_mean
from ratewright.functions.genres import tags
from ratewright.operators.lookup import lookup
from ratewright.operators.profiles import user_tag_stats
from ratewright.operators.reshape import stack
from ratewright.operators.tallies import (
    merge_tallies,
    aggregate_by_movie_year,
    aggregate_by_tag,
    aggregate_ratings,
    mean_from_stats,
    with_ages,
)
from ratewright.storage.scratch import materialize

# Maps each kind of time effect to the feature column that holds its level.
TIME_LEVELS = {"release": "release_yr", "review": "review_yr", "age": "movie_age"}


def compute_global_mean(ratings: DataFrame) -> Column:
    """Compute `mu` and return it as a literal column, which is null if there are no ratings."""
    return lit(ratings.agg(avg("rating")).first()[0]).cast("double")


def compute_pooled_mean(stats: DataFrame) -> Column:
    """Compute `mu` from aggregates that count every rating exactly once."""
    return lit(stats.agg(F.sum("total") / F.sum("n")).first()[0]).cast("double")


def totals_to_effects(stats: DataFrame, mu: Column) -> DataFrame:
    """Replace `total` with the group's `effect`."""
    return stats.withColumn("effect", mean_from_stats() - mu).drop("total")


def totals_to_user_tag_effects(profiles: DataFrame, mu: Column) -> DataFrame:
    """Replace `total` with `effect` in each user's overall stats and in every entry of their `tastes` map."""

    def to_effect(_: Column, tag_stats: Column) -> Column:
        return struct(
            tag_stats.n.alias("n"), (tag_stats.total / tag_stats.n - mu).alias("effect")
        )

    return totals_to_effects(profiles, mu).withColumn(
        "tastes", transform_values("tastes", to_effect)
    )


def fit_effect(ratings: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute the rating count `n` and the `effect` of each group in a single scan."""
    stats = materialize(aggregate_ratings(ratings, *keys))
    return totals_to_effects(stats, compute_pooled_mean(stats))


def fit_time_effects(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute `n` and `effect` per `kind` (see `TIME_LEVELS`) and `level` in a single scan."""
    stats = materialize(time_level_stats(aggregate_by_movie_year(ratings), movies))
    return totals_to_effects(
        stats, compute_pooled_mean(stats.filter("kind = 'review'"))
    )


def fit_tag_effects(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute `n` and `effect` per tag (`genre`) in a single scan."""
    movie_stats = materialize(aggregate_ratings(ratings, "movie_id"))
    return totals_to_effects(
        aggregate_by_tag(movie_stats, movies), compute_pooled_mean(movie_stats)
    )


def fit_user_tag_effects(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute `n` and `effect` per user and tag (`genre`)."""
    spark = ratings.sparkSession
    return totals_to_effects(
        *run_concurrently(
            spark,
            lambda: user_tag_stats(ratings, movies),
            lambda: compute_global_mean(ratings),
        )
    )


def time_level_stats(
    movie_year_stats: DataFrame, movies: DataFrame | None
) -> DataFrame:
    """Aggregate `n` and `total` per `kind` (see `TIME_LEVELS`) and `level`. Null is treated as its own level."""
    levels = stack(
        {kind: [feature] for kind, feature in TIME_LEVELS.items()}, "kind", "level"
    )
    return merge_tallies(
        with_ages(movie_year_stats, movies).select(levels, "n", "total"),
        "kind",
        "level",
    )


def genre_terms(
    movies: DataFrame, tag_effects: DataFrame, key: str = "movie_id"
) -> DataFrame:
    """Compute `genre_sum` (0 if no match) and `genre_mean` per `key`, over its `n_matched` tags that have an effect."""
    movie_tags = movies.select(key, explode_outer(tags()).alias("genre"))
    return (
        # Materialize the effects first; otherwise the size estimate of their upstream join prevents a broadcast.
        lookup(movie_tags, materialize(tag_effects.select("genre", "effect")), "genre")
        .groupBy(key)
        .agg(
            count("effect").cast("int").alias("n_matched"),
            coalesce(F.sum("effect"), lit(0.0)).alias("genre_sum"),
            avg("effect").alias("genre_mean"),
        )
    )


def matched_taste_entries() -> Column:
    """Return the user's `tastes` entries for the movie's `tags`; empty if either is null or none match."""
    return expr(
        "array_compact(transform(coalesce(tags, array()), tag -> try_element_at(tastes, tag)))"
    )


def mean_taste_effect(matched_entries: ColumnOrName, penalty: float = 0) -> Column:
    """Return the mean effect of `matched_taste_entries`, each shrunk by `penalty`; 0 if there are none."""
    return array_mean(
        matched_entries, lambda entry: shrink_effect(entry.effect, entry.n, penalty)
    )


def shrink_effect(effect: Column, n: Column, penalty: float) -> Column:
    """Shrink the effect toward zero, as if its group had `penalty` additional ratings equal to `mu`."""
    return effect * n / (n + penalty) if penalty else effect
