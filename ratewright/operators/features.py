"""Join ratings to the movie catalogue and derive the features shared by analyses and models.

Wherever this library accepts None for `movies`, the input rows must already have `title` and `genres` columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from ratewright.functions.ages import age_bucket, movie_age
from ratewright.functions.dates import review_year
from ratewright.functions.genres import has_tag, tags
from ratewright.functions.stars import whole_star
from ratewright.functions.titles import release_year
from ratewright.operators.lookup import lookup


def movie_tags(movies: DataFrame) -> DataFrame:
    """Return each movie's `tags` array."""
    return movies.select("movie_id", tags().alias("tags"))


def movie_years(movies: DataFrame) -> DataFrame:
    """Return each movie's `release_yr`."""
    return movies.select("movie_id", release_year().alias("release_yr"))


def enrich(ratings: DataFrame, movies: DataFrame | None) -> DataFrame:
    """Add `title` and `genres` to every row; both are null for movies missing from the catalogue."""
    return (
        ratings
        if movies is None
        else lookup(ratings, movies.select("movie_id", "title", "genres"), "movie_id")
    )


def with_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add `whole_star`, `review_yr`, `release_yr`, `movie_age` and `age_bucket` to every rating."""
    return (
        lookup(ratings, movie_years(movies), "movie_id")
        .select(
            *ratings.columns,
            whole_star().alias("whole_star"),
            review_year().alias("review_yr"),
            "release_yr"
        )
        .withColumn("movie_age", movie_age())
        .withColumn("age_bucket", age_bucket())
    )


def explode_tags(df: DataFrame, movies: DataFrame | None) -> DataFrame:
    """Explode each row into one row per movie tag, stored in `genre`. Rows without tags are dropped."""
    if movies is None:
        return df.withColumn("genre", explode(tags()))
    return lookup(df, movie_tags(movies), "movie_id", "inner").select(
        *df.columns, explode("tags").alias("genre")
    )


def filter_by_genre_pattern(
    ratings: DataFrame, movies: DataFrame, pattern: str
) -> DataFrame:
    """Return the ratings whose genres match the regex `pattern`; `has_tag` flags those where it is an exact tag."""
    matches = movies.filter(col("genres").rlike(pattern))
    return lookup(
        ratings,
        matches.select("movie_id", "genres", has_tag(pattern).alias("has_tag")),
        "movie_id",
        "inner",
    )
