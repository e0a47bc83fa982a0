"""Exploratory queries on the rating log: summary statistics, distributions, and movie and genre rankings."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators import summaries
from ratewright.operators.histogram import histogram
from ratewright.operators.ranking import rank_by_count
from ratewright.operators.tallies import count_by, rated, aggregate_ratings
from ratewright.queries import sql
from ratewright.sources.tables import read_table, read_tables


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the ratings joined to movies: position, data type, row count and null count."""
    return summaries.profile_enriched(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


TABLE_PROFILE_SQL = """
SELECT unnest(['user_id', 'movie_id', 'rating', 'ts', 'title', 'genres']) AS column_name,
       unnest([1, 2, 3, 4, 5, 6]) AS ordinal,
       unnest(['bigint', 'bigint', 'double', 'bigint', 'string', 'string']) AS data_type,
       n_rows, n_rows - unnest(filled) AS n_null
FROM (SELECT count(*) AS n_rows,
             [count(user_id), count(movie_id), count(rating), count(ts), count(title), count(genres)] AS filled
      FROM ratings LEFT JOIN movies USING (movie_id))"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the rating count, mean rating, exact distinct counts and release year range."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    metrics = summaries.headline_numbers(
        aggregate_ratings(ratings, "movie_id"),
        aggregate_ratings(ratings, "user_id"),
        movies,
    )
    return metrics.withColumnRenamed("n", "n_ratings").drop("longest_genres")


DATASET_SUMMARY_SQL = f"""{sql.WITH_LOG}
SELECT count(*) AS n_ratings, avg(rating) AS mean_rating, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, count(DISTINCT genres) AS n_genre_combinations,
       min(release_yr) AS first_release_yr, max(release_yr) AS last_release_yr
FROM rated"""


def training_set_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table size, distinct ID counts, selected rating and genre counts, and most common title and rating."""
    return summaries.answer_questions(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


TRAINING_SET_QUESTIONS_SQL = f"""{sql.WITH_LOG}
SELECT 'size' AS question, 'rows' AS label, count(*) AS n FROM ratings
UNION ALL SELECT 'size', 'columns', 6
UNION ALL SELECT 'rating_equals', '0', count(*) FROM ratings WHERE rating = 0
UNION ALL SELECT 'rating_equals', '3', count(*) FROM ratings WHERE rating = 3
UNION ALL SELECT 'distinct', 'movies', count(DISTINCT movie_id) FROM ratings
UNION ALL SELECT 'distinct', 'users', count(DISTINCT user_id) FROM ratings
UNION ALL SELECT 'genre_contains', word, (SELECT count(*) FROM featured WHERE contains(genres, word))
          FROM unnest(['Drama', 'Comedy', 'Thriller', 'Romance']) words(word)
UNION ALL (SELECT 'top_title', title, count(*) AS n FROM featured WHERE title <> ''
           GROUP BY title ORDER BY n DESC, title LIMIT 1)
UNION ALL (SELECT 'top_rating', printf('%.1f', rating), count(*) AS n FROM rated
           GROUP BY rating ORDER BY n DESC, rating LIMIT 1)"""


def exploration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and average the ratings overall and by floored rating, genre, review year, release year and movie age."""
    return summaries.means_by_dimension(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


EXPLORATION_SUMMARY_SQL = f"""{sql.WITH_LOG}
SELECT dimension, label, count(*) AS n, avg(rating) AS mean_rating FROM (
    SELECT 'all' AS dimension, 'all' AS label, rating FROM rated
    UNION ALL SELECT 'whole_star', CAST(whole_star AS VARCHAR), rating FROM rated
    UNION ALL SELECT 'tag', genre, rating FROM tagged
    UNION ALL SELECT 'review_yr', CAST(review_yr AS VARCHAR), rating FROM rated
    UNION ALL SELECT 'release_yr', CAST(release_yr AS VARCHAR), rating FROM rated
    UNION ALL SELECT 'age', CAST(movie_age AS VARCHAR), rating FROM rated)
GROUP BY dimension, label"""


def longest_genre_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest genre string in the rating log, to estimate how many genre columns are needed."""
    return summaries.longest_genres(
        summaries.movies_with_ratings(
            *read_tables(spark, data_dir, "ratings", "movies")
        )
    )


LONGEST_GENRE_STRING_SQL = """
SELECT genres, CAST(length(genres) AS INTEGER) AS n_chars, CAST(len(string_split(genres, '|')) AS INTEGER) AS n_pieces
FROM movies SEMI JOIN ratings USING (movie_id) WHERE genres IS NOT NULL ORDER BY n_chars DESC, genres LIMIT 1"""


def genre_combination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings per genre combination."""
    return summaries.combination_counts(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


GENRE_COMBINATION_COUNTS_SQL = """
SELECT genres, count(*) AS n FROM ratings LEFT JOIN movies USING (movie_id) GROUP BY genres"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each rating value and rank the values by frequency."""
    return rank_by_count(
        count_by(rated(read_table(spark, data_dir, "ratings")), "rating"), "rating"
    )


RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS n, CAST(row_number() OVER (ORDER BY n DESC, rating) AS INTEGER) AS place
FROM ratings WHERE rating IS NOT NULL GROUP BY rating"""


def whole_star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings by floored value, which smooths out the less frequent half-star ratings."""
    return summaries.whole_star_counts(
        count_by(rated(read_table(spark, data_dir, "ratings")), "rating")
    )


WHOLE_STAR_DISTRIBUTION_SQL = (
    f"{sql.WITH_LOG} SELECT whole_star, count(*) AS n FROM rated GROUP BY whole_star"
)


def stars_by_first_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings by floored value and first-listed genre, so that each rating is counted once."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return summaries.first_genre_star_counts(
        count_by(rated(ratings), "movie_id", "rating"), movies
    )


STARS_BY_FIRST_GENRE_SQL = f"""{sql.WITH_LOG}
SELECT string_split(genres, '|')[1] AS first_genre, whole_star, count(*) AS n FROM rated GROUP BY ALL"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings in ten equal-width bins."""
    return histogram(
        count_by(rated(read_table(spark, data_dir, "ratings")), "rating"), bins=10
    )


RATING_HISTOGRAM_SQL = f"""{sql.WITH_LOG}, {sql.bins(10)}
SELECT bin, centre, count(rating) AS n FROM bins LEFT JOIN binned USING (bin) GROUP BY bin, centre"""


def genre_counts_and_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per genre, ranked by count."""
    return summaries.rank_tags(*read_tables(spark, data_dir, "ratings", "movies"))


GENRE_COUNTS_AND_MEANS_SQL = f"""{sql.WITH_LOG}
SELECT genre, count(*) AS n, avg(rating) AS mean_rating,
       CAST(row_number() OVER (ORDER BY n DESC, genre) AS INTEGER) AS place
FROM tagged GROUP BY genre"""


def movie_popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every movie in the rating log by its number of ratings."""
    return summaries.rank_movies(*read_tables(spark, data_dir, "ratings", "movies"))


MOVIE_POPULARITY_RANKING_SQL = """
SELECT movie_id, title, count(*) AS n, row_number() OVER (ORDER BY n DESC, movie_id) AS place
FROM ratings LEFT JOIN movies USING (movie_id) GROUP BY movie_id, title"""
