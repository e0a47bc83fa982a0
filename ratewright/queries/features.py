"""Row-level feature queries for ratings and movies."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.genres import slots
from ratewright.functions.titles import release_year, title_prefix, title_suffix
from ratewright.operators.features import (
    explode_tags,
    filter_by_genre_pattern,
    with_features,
)
from ratewright.operators.summaries import movies_with_ratings, distinct_tags
from ratewright.queries import sql
from ratewright.sources.tables import read_table, read_tables


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the floored rating, review year, release year, movie age and age bucket to each rating."""
    return with_features(*read_tables(spark, data_dir, "ratings", "movies"))


RATING_FEATURES_SQL = f"""{sql.WITH_LOG}
SELECT user_id, movie_id, rating, ts, whole_star, review_yr, release_yr, movie_age, {sql.FOUR_AGE_BUCKETS} AS age_bucket
FROM featured"""


def title_year_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each title into a prefix and a five-character suffix, and parse the release year from the suffix."""
    return read_table(spark, data_dir, "movies").select(
        "movie_id",
        title_prefix().alias("title_head"),
        title_suffix().alias("title_tail"),
        release_year().alias("release_yr"),
    )


TITLE_YEAR_SPLIT_SQL = f"""{sql.WITH_LOG}
SELECT movie_id, left(title, -5) AS title_head, right(title, 5) AS title_tail, release_yr FROM catalogue"""


def genre_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each movie's genres into eight columns, for tools that do not support arrays."""
    columns = [
        slot.alias(f"genre{position}") for position, slot in enumerate(slots(), start=1)
    ]
    return read_table(spark, data_dir, "movies").select("movie_id", "genres", *columns)


GENRE_SLOTS_SQL = """
SELECT movie_id, genres, p[1] AS genre1, p[2] AS genre2, p[3] AS genre3, p[4] AS genre4, p[5] AS genre5,
       p[6] AS genre6, p[7] AS genre7, CASE WHEN len(p) > 7 THEN array_to_string(p[8:], '|') END AS genre8
FROM (SELECT *, string_split(genres, '|') AS p FROM movies)"""


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct genre tags of the movies that appear in the ratings table."""
    return distinct_tags(
        movies_with_ratings(*read_tables(spark, data_dir, "ratings", "movies"))
    )


GENRE_VOCABULARY_SQL = f"{sql.WITH_LOG} SELECT DISTINCT genre FROM ratings JOIN movie_tags USING (movie_id)"


def user_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each rating into one row per genre tag of its movie."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return explode_tags(ratings.drop("ts"), movies)


USER_GENRE_RATINGS_SQL = f"""{sql.WITH_LOG}
SELECT user_id, movie_id, rating, genre FROM ratings JOIN movie_tags USING (movie_id)"""


def filter_ratings_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to ratings whose genres string contains "Comedy", and flag exact tag matches."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return filter_by_genre_pattern(ratings, movies, "Comedy")


FILTER_RATINGS_BY_GENRE_SQL = """
SELECT user_id, movie_id, rating, ts, genres, list_contains(string_split(genres, '|'), 'Comedy') AS has_tag
FROM ratings JOIN movies USING (movie_id) WHERE regexp_matches(genres, 'Comedy')"""
