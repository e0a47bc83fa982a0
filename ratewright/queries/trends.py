"""Rating trends by review year, release year and movie age."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.ages import age_bucket
from ratewright.functions.dates import review_year
from ratewright.operators.histogram import histogram
from ratewright.operators.ranking import pareto, rank_by_count
from ratewright.operators.smoothing import smooth
from ratewright.operators.summaries import age_bucket_means, review_year_means
from ratewright.operators.tallies import (
    as_means,
    count_by,
    merge_counts,
    merge_tallies,
    aggregate_by_movie_year,
    rated,
    aggregate_by_tag,
    aggregate_ratings,
    with_ages,
    with_release_year,
)
from ratewright.queries import sql
from ratewright.sources.tables import read_table, read_tables


def review_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per review year and rank the years by count."""
    timestamped_ratings = read_table(spark, data_dir, "ratings").filter(
        "ts IS NOT NULL"
    )
    return rank_by_count(
        count_by(timestamped_ratings, review_year().alias("review_yr")), "review_yr"
    )


REVIEW_YEAR_COUNTS_SQL = f"""{sql.WITH_LOG}
SELECT review_yr, count(*) AS n, CAST(row_number() OVER (ORDER BY n DESC, review_yr) AS INTEGER) AS place
FROM featured WHERE ts IS NOT NULL GROUP BY review_yr"""


def mean_by_review_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per review year, excluding 1995 and 2009, which have too few ratings."""
    return review_year_means(
        aggregate_ratings(
            read_table(spark, data_dir, "ratings"), review_year().alias("review_yr")
        )
    )


MEAN_BY_REVIEW_YEAR_SQL = f"""{sql.WITH_LOG}
SELECT review_yr, count(*) AS n, avg(rating) AS mean_rating FROM rated
WHERE review_yr NOT IN (1995, 2009) GROUP BY review_yr"""


def mean_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per release year."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return as_means(
        merge_tallies(
            with_release_year(aggregate_ratings(ratings, "movie_id"), movies),
            "release_yr",
        )
    )


MEAN_BY_RELEASE_YEAR_SQL = f"""{sql.WITH_LOG}
SELECT release_yr, count(*) AS n, avg(rating) AS mean_rating FROM rated GROUP BY release_yr"""


def release_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smoothed trend to the noisy mean ratings per release year."""
    return smooth(mean_by_release_year(spark, data_dir), "release_yr", "mean_rating")


RELEASE_YEAR_TREND_SQL = f"""{sql.WITH_LOG}, {sql.trends("(SELECT *, '' AS genre FROM rated)")}
SELECT grid_index, x, trend FROM trends"""


def genre_release_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smoothed trend to the mean ratings per release year, separately for each genre tag."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    yearly_stats = aggregate_by_tag(
        with_release_year(aggregate_ratings(ratings, "movie_id"), movies),
        movies,
        "release_yr",
    )
    return smooth(as_means(yearly_stats), "release_yr", "mean_rating", by=["genre"])


GENRE_RELEASE_TRENDS_SQL = (
    f"{sql.WITH_LOG}, {sql.trends('tagged')} SELECT * FROM trends"
)


def mean_by_movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating by movie age at the time of rating."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return as_means(
        merge_tallies(with_ages(aggregate_by_movie_year(ratings), movies), "movie_age")
    )


MEAN_BY_MOVIE_AGE_SQL = f"""{sql.WITH_LOG}
SELECT movie_age, count(*) AS n, avg(rating) AS mean_rating FROM rated GROUP BY movie_age"""


def mean_by_age_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per movie age bucket, for both the four-bucket and seven-bucket schemes."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return age_bucket_means(with_ages(aggregate_by_movie_year(ratings), movies))


MEAN_BY_AGE_BUCKET_SQL = f"""{sql.WITH_LOG}
SELECT scheme, age_bucket, count(*) AS n, avg(rating) AS mean_rating FROM (
    SELECT 'four' AS scheme, {sql.FOUR_AGE_BUCKETS} AS age_bucket, rating FROM rated
    UNION ALL SELECT 'seven', CASE WHEN movie_age <= 10 THEN '0-10' WHEN movie_age <= 20 THEN '11-20'
        WHEN movie_age <= 30 THEN '21-30' WHEN movie_age <= 40 THEN '31-40' WHEN movie_age <= 50 THEN '41-50'
        WHEN movie_age <= 74 THEN '51-74' WHEN movie_age <= 100 THEN '75+' END, rating FROM rated)
GROUP BY scheme, age_bucket"""


def histogram_by_age_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rating histogram per movie age bucket, using the same five bins for every bucket."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    counts = with_ages(
        count_by(
            rated(ratings), "movie_id", review_year().alias("review_yr"), "rating"
        ),
        movies,
    )
    return histogram(
        merge_counts(counts, age_bucket().alias("age_bucket"), "rating"),
        bins=5,
        by=["age_bucket"],
    )


HISTOGRAM_BY_AGE_BUCKET_SQL = f"""{sql.WITH_LOG}, {sql.bins(5)}
SELECT {sql.FOUR_AGE_BUCKETS} AS age_bucket, bins.bin, centre, count(*) FILTER (binned.bin = bins.bin) AS n
FROM binned, bins GROUP BY ALL"""


def movie_age_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movie ages by their share of all ratings, with running totals."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    counts = with_ages(
        count_by(ratings, "movie_id", review_year().alias("review_yr")), movies
    )
    return pareto(merge_counts(counts, "movie_age"), "movie_age")


MOVIE_AGE_PARETO_SQL = f"""{sql.WITH_LOG}
SELECT movie_age, CAST(row_number() OVER ranked AS INTEGER) AS place, n,
       CAST(sum(n) OVER ranked AS BIGINT) AS running_n,
       100 * n / sum(n) OVER () AS pct, 100 * sum(n) OVER ranked / sum(n) OVER () AS running_pct
FROM (SELECT movie_age, count(*) AS n FROM featured GROUP BY movie_age)
WINDOW ranked AS (ORDER BY n DESC, movie_age NULLS LAST)"""
