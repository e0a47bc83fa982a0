"""Additive rating stats (tallies): the count `n` and sum `total` of the ratings in each group.

Stats merge by addition, so ratings can be pre-aggregated per movie before the catalogue join, and
stored stats can be updated incrementally. Half-star ratings sum exactly in floating point, so means
do not depend on row order.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from ratewright.functions import ColumnOrName
from ratewright.functions.ages import movie_age
from ratewright.functions.dates import review_year
from ratewright.functions.genres import tags
from ratewright.functions.titles import release_year


class TrainingStats(NamedTuple):
    """The per-movie and per-user aggregates of a training set, from which all effects are computed.

    `by_movie` may have extra grouping keys. It must include `review_yr` for time effects, and `title` and `genres`
    when there is no catalogue. For taste effects, `by_user` must contain the output of `user_profiles`.
    """

    by_movie: DataFrame
    by_user: DataFrame


def rated(ratings: DataFrame) -> DataFrame:
    """Return the rows with a non-null rating."""
    return ratings.filter("rating IS NOT NULL")


def count_by(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Count the rows in each group as `n`, including rows with a null rating."""
    return df.groupBy(*keys).agg(count("*").alias("n"))


def merge_counts(counts: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Roll up counts to the given keys."""
    return counts.groupBy(*keys).agg(F.sum("n").alias("n"))


def sum_counts_where(condition: Column | None = None) -> Column:
    """Return an aggregate that sums `n`, optionally filtered by `condition`. It yields 0 if no rows match."""
    return coalesce(
        F.sum("n" if condition is None else when(condition, col("n"))), lit(0)
    )


def aggregate_ratings(ratings: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute the count and sum of the non-null ratings in each group."""
    return (
        rated(ratings)
        .groupBy(*keys)
        .agg(count("*").alias("n"), F.sum("rating").alias("total"))
    )


def to_unit_stats(ratings: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Convert each non-null rating to a mergeable stats row with `n` = 1."""
    return rated(ratings).select(
        *keys, lit(1).cast("long").alias("n"), col("rating").alias("total")
    )


def merge_tallies(tallies: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Roll up rating stats to the given keys."""
    return tallies.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )


def negate_stats(tallies: DataFrame) -> DataFrame:
    """Negate `n` and `total`, so that merging the result subtracts the original stats."""
    return tallies.withColumns({"n": -col("n"), "total": -col("total")})


def net_tallies(tallies: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Merge positive and negative stats, dropping the groups that net to zero."""
    return merge_tallies(tallies, *keys).filter("n != 0 OR total != 0")


def mean_from_stats() -> Column:
    """Return the mean rating, `total / n`."""
    return col("total") / col("n")


def as_means(tallies: DataFrame) -> DataFrame:
    """Replace `total` with `mean_rating`."""
    return tallies.withColumn("mean_rating", mean_from_stats()).drop("total")


def with_movie_details(
    by_movie: DataFrame, movies: DataFrame | None, **derived_columns: Column
) -> DataFrame:
    """Add columns derived from title and genres to an aggregate. With few rows per movie, the join has no skew."""
    if movies is None:
        return by_movie.withColumns(derived_columns)
    return by_movie.join(
        movies.withColumns(derived_columns).select("movie_id", *derived_columns),
        "movie_id",
        "left",
    )


def embedded_movie_columns(ratings: DataFrame, movies: DataFrame | None) -> list[str]:
    """Return the columns that a per-movie aggregate must retain when there is no catalogue to join them from."""
    return [
        name
        for name in ("title", "genres")
        if movies is None and name in ratings.columns
    ]


def aggregate_by_tag(
    movie_stats: DataFrame, movies: DataFrame | None, *keys: str
) -> DataFrame:
    """Roll up per-movie stats by tag (`genre`) and any extra keys. A rating counts in full under each tag."""
    tagged = with_movie_details(movie_stats, movies, tags=tags())
    return merge_tallies(tagged.withColumn("genre", explode("tags")), "genre", *keys)


def aggregate_by_movie_year(ratings: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate ratings by movie, `review_yr` and any extra keys, the grain needed for time and tag analyses."""
    return aggregate_ratings(
        ratings, "movie_id", review_year().alias("review_yr"), *keys
    )


def with_release_year(by_movie: DataFrame, movies: DataFrame | None) -> DataFrame:
    """Add `release_yr` to an aggregate by movie."""
    return with_movie_details(by_movie, movies, release_yr=release_year())


def with_ages(by_movie_and_year: DataFrame, movies: DataFrame | None) -> DataFrame:
    """Add `release_yr` and `movie_age` to an aggregate by movie and review year."""
    return with_release_year(by_movie_and_year, movies).withColumn(
        "movie_age", movie_age()
    )
