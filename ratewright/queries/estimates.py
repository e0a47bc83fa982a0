"""Approximate queries with bounded error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from ratewright.operators import sketches
from ratewright.operators.profiles import user_tag_stats
from ratewright.operators.reshape import union_labelled
from ratewright.operators.tallies import count_by, rated, mean_from_stats
from ratewright.sources.tables import read_table, read_tables


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of users, movies and genre combinations, per review year and overall."""
    return sketches.distinct_counts_by_year(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the rating count per user and per movie, to help choose pruning thresholds."""
    ratings = rated(read_table(spark, data_dir, "ratings"))
    counts = {
        kind: count_by(ratings, f"{kind}_id").selectExpr("n AS n_ratings")
        for kind in ("user", "movie")
    }
    return sketches.quantiles(
        union_labelled(counts, "kind"),
        "kind",
        "n_ratings",
        [25, 50, 75, 90, 99],
        0.0002,
    )


def approx_user_genre_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the users' mean ratings per genre tag, as an alternative to plotting every user."""
    stats = user_tag_stats(*read_tables(spark, data_dir, "ratings", "movies"))
    means = stats.select("genre", mean_from_stats().alias("user_mean"))
    return sketches.quantiles(
        means, "genre", "user_mean", [5, 25, 50, 75, 95], 0.001
    ).withColumnRenamed("n", "n_users")


def approx_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies that account for at least 0.2% of all ratings, without counting every movie."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    popular = sketches.heavy_hitters(ratings, "movie_id")
    # Safe to broadcast: at most 500 movies can reach the 0.2% threshold.
    titles = movies.join(broadcast(popular), "movie_id", "left_semi")
    return popular.join(titles, "movie_id", "left").select(
        "movie_id", "title", col("n").alias("n_estimate")
    )


APPROX_POPULAR_MOVIES_SQL = """
SELECT movie_id, title, count(*) AS n_estimate FROM ratings LEFT JOIN movies USING (movie_id)
GROUP BY movie_id, title HAVING 500 * count(*) >= (SELECT count(*) FROM ratings)"""
