"""Queries for the effect tables used to build the additive models."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.models import effects
from ratewright.models.additive import fit
from ratewright.models.explain import explode_genre_slot_effects
from ratewright.models.pooling import taste_variances
from ratewright.queries import sql
from ratewright.queries.features import GENRE_SLOTS_SQL
from ratewright.sources.tables import read_table, read_tables


def effect_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of each movie's mean rating from the global mean."""
    return effects.fit_effect(read_table(spark, data_dir, "ratings"), "movie_id")


EFFECT_MOVIE_SQL = f"{sql.WITH_LOG} SELECT * FROM movie_effects"


def effect_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of each user's mean rating from the global mean."""
    return effects.fit_effect(read_table(spark, data_dir, "ratings"), "user_id")


EFFECT_USER_SQL = f"{sql.WITH_LOG} SELECT * FROM user_effects"


def effect_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation from the global mean rating for each release year, review year and movie age."""
    return effects.fit_time_effects(*read_tables(spark, data_dir, "ratings", "movies"))


EFFECT_TIME_SQL = f"""{sql.WITH_LOG}
SELECT 'release' AS kind, * FROM release_effects
UNION ALL SELECT 'review', * FROM review_effects
UNION ALL SELECT 'age', * FROM age_effects"""


def effect_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of each genre tag's mean rating from the global mean."""
    return effects.fit_tag_effects(*read_tables(spark, data_dir, "ratings", "movies"))


EFFECT_GENRE_SQL = f"{sql.WITH_LOG} SELECT * FROM tag_effects"


def effect_user_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of each user's mean rating per genre tag from the global mean."""
    return effects.fit_user_tag_effects(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


EFFECT_USER_GENRE_SQL = f"{sql.WITH_LOG} SELECT * FROM user_tag_effects"


def movie_genre_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum and mean of the genre tag effects for each movie in the catalogue."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return effects.genre_terms(movies, effects.fit_tag_effects(ratings, movies))


MOVIE_GENRE_TERMS_SQL = f"""{sql.WITH_LOG}
SELECT movie_id, CAST(coalesce(n, 0) AS INTEGER) AS n_matched, coalesce(total, 0) AS genre_sum, mean AS genre_mean
FROM movies LEFT JOIN genre_terms USING (movie_id)"""


def genre_slot_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each test row into one row per genre slot, with that genre's global and per-user effects."""
    ratings, movies, test = read_tables(
        spark, data_dir, "ratings", "movies", "test_ratings"
    )
    fitted = fit(ratings, movies, ["genre_sum", "taste_sum"])
    return explode_genre_slot_effects(
        fitted, test.select("test_id", "user_id", "movie_id"), movies
    ).drop("user_id", "movie_id")


GENRE_SLOT_EFFECTS_SQL = f"""{sql.WITH_LOG},
slots AS (
    SELECT test_id, user_id, unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS slot,
           unnest([genre1, genre2, genre3, genre4, genre5, genre6, genre7, genre8]) AS genre
    FROM test_ratings LEFT JOIN ({GENRE_SLOTS_SQL}) USING (movie_id))
SELECT test_id, slot, genre, g.effect AS genre_effect, u.effect AS user_genre_effect
FROM slots LEFT JOIN tag_effects g USING (genre) LEFT JOIN user_tag_effects u USING (user_id, genre)"""


def taste_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each genre's variance into user preference and noise, and estimate the ratings needed to detect a preference."""
    return taste_variances(*read_tables(spark, data_dir, "ratings", "movies"))


TASTE_RELIABILITY_SQL = f"""{sql.WITH_LOG}, {sql.TASTE_VARIANCES}
SELECT *, noise_variance / nullif(taste_variance, 0) AS ratings_needed FROM variances"""
