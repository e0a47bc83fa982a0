"""Queries for ingesting raw lines and CSV exports, exporting CSV and auditing data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratewright.operators.audits import audit_catalogue, audit_ratings
from ratewright.plans.exports import export_csv
from ratewright.plans.ingest import ingest
from ratewright.queries import sql
from ratewright.sources.lines import (
    OK,
    RATING_FIELDS,
    parse_export,
    parse_movies,
    parse_ratings,
)
from ratewright.sources.tables import read_table, read_tables
from ratewright.storage.scratch import new_scratch_path


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw rating lines into a typed table and a quarantine table, and return each line's parse result."""
    ingested = ingest(
        read_table(spark, data_dir, "rating_lines"),
        parse_ratings,
        new_scratch_path(spark, "ratings"),
    )
    return ingested.every_line().select(
        "line_id", (col("status") == OK).alias("ok"), *RATING_FIELDS
    )


PARSE_RATING_LINES_SQL = f"""WITH {sql.PARSED_RATINGS}
SELECT line_id, user_id IS NOT NULL AS ok, user_id, movie_id, rating, ts
FROM rating_lines LEFT JOIN parsed_ratings USING (line_id)"""


def parse_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw movie lines into a catalogue deduplicated by movie id, and return each line's parse result."""
    lines = read_table(spark, data_dir, "movie_lines")
    return ingest(lines, parse_movies, new_scratch_path(spark, "movies")).every_line()


PARSE_MOVIE_LINES_SQL = f"""WITH {sql.PARSED_MOVIES}
SELECT line_id, CASE WHEN is_first THEN 'ok' WHEN NOT is_first THEN 'repeat' ELSE 'malformed' END AS status,
       movie_id, title, genres
FROM movie_lines LEFT JOIN parsed_movies USING (line_id)"""


def load_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a CSV export into a typed table and a quarantine table, and return each line's parse result."""
    lines = read_table(spark, data_dir, "export_lines")
    return ingest(lines, parse_export, new_scratch_path(spark, "export")).every_line()


LOAD_CSV_EXPORT_SQL = r"""
WITH trimmed AS (SELECT line_id, rtrim(line, chr(13)) AS text FROM export_lines),
fields AS (
    SELECT *, regexp_extract(text,
        '^([0-9]{1,18}|NA),([0-9]{1,18}|NA),([0-9]+(?:\.[0-9]+)?|NA),([0-9]{1,18}|NA),'
        || '("(?:[^"]|"")*"|NA),("(?:[^"]|"")*"|NA)$', ['u', 'm', 'r', 's', 't', 'g']) AS f
    FROM trimmed)
SELECT line_id,
       CASE WHEN text = '"user_id","movie_id","rating","ts","title","genres"' THEN 'header'
            WHEN f.u <> '' THEN 'ok' ELSE 'malformed' END AS status,
       TRY_CAST(f.u AS BIGINT) AS user_id, TRY_CAST(f.m AS BIGINT) AS movie_id,
       TRY_CAST(f.r AS DOUBLE) AS rating, TRY_CAST(f.s AS BIGINT) AS ts,
       CASE WHEN f.t LIKE '"%' THEN replace(f.t[2:-2], '""', '"') END AS title,
       CASE WHEN f.g LIKE '"%' THEN replace(f.g[2:-2], '""', '"') END AS genres
FROM fields"""


def export_enriched_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalogue and the ratings enriched with title and genres to CSV, and read the ratings back."""
    return export_csv(
        *read_tables(spark, data_dir, "ratings", "movies"),
        new_scratch_path(spark, "csv"),
    ).enriched


EXPORT_ENRICHED_CSV_SQL = """
SELECT user_id, movie_id, rating, ts, nullif(title, 'NA') AS title, nullif(genres, 'NA') AS genres
FROM ratings LEFT JOIN movies USING (movie_id)"""


def ratings_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null ratings, null timestamps, duplicates, ratings of unknown movies and ratings that predate release."""
    return audit_ratings(*read_tables(spark, data_dir, "ratings", "movies"))


RATINGS_QUALITY_AUDIT_SQL = f"""{sql.WITH_LOG}
SELECT 'rows' AS finding, count(*) AS n FROM ratings
UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'null_ts', count(*) FROM ratings WHERE ts IS NULL
UNION ALL SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) FROM ratings
UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings
UNION ALL SELECT 'unlisted_movie', count(*) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'before_release', count(*) FROM featured WHERE review_yr < release_yr"""


def catalogue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List movies with no release year, a duplicate title, or missing, duplicate, unsorted or too many genre tags."""
    return audit_catalogue(read_table(spark, data_dir, "movies"))


CATALOGUE_AUDIT_SQL = f"""{sql.WITH_LOG},
pieces AS (SELECT movie_id, list_filter(string_split(coalesce(genres, ''), '|'), lambda p: p <> '') AS p FROM movies)
SELECT movie_id, 'no_year' AS finding FROM catalogue WHERE release_yr IS NULL
UNION ALL (SELECT movie_id, 'shared_title' FROM movies WHERE title <> '' QUALIFY count(*) OVER (PARTITION BY title) > 1)
UNION ALL SELECT movie_id, 'no_tags' FROM pieces WHERE len(p) = 0
UNION ALL SELECT movie_id, 'repeated_tag' FROM pieces WHERE list_unique(p) < len(p)
UNION ALL SELECT movie_id, 'over_eight_tags' FROM pieces WHERE list_unique(p) > 8
UNION ALL SELECT movie_id, 'unsorted_tags' FROM pieces WHERE p <> list_sort(p)"""
