"""Data quality checks for ratings and movies that violate the assumptions of feature extraction and the models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
)

from ratewright.functions.dates import review_year
from ratewright.functions.genres import SLOT_COUNT, genre_tags
from ratewright.functions.titles import release_year
from ratewright.operators.features import movie_years
from ratewright.operators.lookup import lookup
from ratewright.operators.reshape import stack
from ratewright.operators.tallies import count_by, sum_counts_where


def audit_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per `finding`, with the number of affected ratings `n`."""
    counts = count_by(
        ratings,
        "movie_id",
        review_year().alias("review_yr"),
        isnull("rating").alias("unrated"),
    )
    catalogue = movie_years(movies).withColumn("listed", lit(True))
    issues = counts.join(catalogue, "movie_id", "left").agg(
        sum_counts_where().alias("rows"),
        sum_counts_where(col("unrated")).alias("null_rating"),
        sum_counts_where(isnull("review_yr")).alias("null_ts"),
        sum_counts_where(isnull("listed")).alias("unlisted_movie"),
        sum_counts_where(col("review_yr") < col("release_yr")).alias("before_release"),
    )
    duplicates = (
        count_by(ratings, "user_id", "movie_id", "rating", "ts")
        .groupBy("user_id", "movie_id")
        .agg(F.sum("n").alias("n"), count("*").alias("variants"))
        .selectExpr(
            "coalesce(sum(n - variants), 0) AS repeated_row",
            "coalesce(sum(n - 1), 0) AS repeated_pair",
        )
    )
    return issues.unpivot([], None, "finding", "n").unionByName(
        duplicates.unpivot([], None, "finding", "n")
    )


def audit_catalogue(movies: DataFrame) -> DataFrame:
    """Return one row per movie and `finding`. Movies that pass every check are omitted."""
    duplicate_titles = count_by(movies.filter("title != ''"), "title").filter("n > 1")
    raw_tags = col("listed")
    n_distinct_tags = size(array_distinct(raw_tags))
    checks = {
        "no_year": [release_year().isNull()],
        "shared_title": [isnotnull("n")],
        "no_tags": [size(raw_tags) == 0],
        "repeated_tag": [n_distinct_tags < size(raw_tags)],
        "over_eight_tags": [n_distinct_tags > SLOT_COUNT],
        "unsorted_tags": [raw_tags != sort_array(raw_tags)],
    }
    return (
        lookup(movies, duplicate_titles, "title")
        .withColumn("listed", genre_tags())
        .select("movie_id", stack(checks, "finding", "applies"))
        .filter("applies")
        .drop("applies")
    )
