"""Parse raw lines into typed tables and quarantine the lines that fail to parse."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from ratewright.concurrency import run_concurrently
from ratewright.operators.holdout import with_sampling_hash
from ratewright.sources.lines import OK, parse_movies, parse_ratings
from ratewright.storage.versions import VersionedDirectory

Parser = Callable[[DataFrame], DataFrame]


class Ingested(NamedTuple):
    """The typed `records`, and the `quarantine` of rejected lines with their status and raw text."""

    records: DataFrame
    quarantine: DataFrame

    @classmethod
    def of(cls, parsed: DataFrame) -> "Ingested":
        """Split parsed lines into valid and quarantined rows by status."""
        is_ok = col("status") == OK
        return cls(parsed.filter(is_ok).drop("line", "status"), parsed.filter(~is_ok))

    def every_line(self) -> DataFrame:
        """Return one row per input line: `line_id`, `status` and the parsed fields, which are null if parsing failed."""
        fields = self.records.drop("line_id").columns
        accepted = self.records.select("line_id", lit(OK).alias("status"), *fields)
        return accepted.unionByName(self.quarantine.drop("line"))


def ingest(lines: DataFrame, parser: Parser, out_dir: str) -> Ingested:
    """Parse lines with a parser from `ratewright.sources.lines` and publish the records and quarantine."""
    with VersionedDirectory(lines.sparkSession, out_dir).publish() as version_dir:
        return write_parsed(lines, parser, version_dir)


def write_parsed(lines: DataFrame, parser: Parser, base_dir: str) -> Ingested:
    """Parse lines in a single pass and write them to the `lines` table under `base_dir`, partitioned by status."""
    parsed = clear_parsed_text(parser(lines))
    path = f"{base_dir}/lines"
    parsed.write.partitionBy("status").parquet(path)
    return Ingested.of(
        lines.sparkSession.read.schema(parsed.schema)
        .parquet(path)
        .select(parsed.columns)
    )


def clear_parsed_text(parsed: DataFrame) -> DataFrame:
    """Null out the raw text of valid lines, keeping it only for quarantined lines."""
    return parsed.withColumn("line", when(col("status") != OK, col("line")))


def parser_with_sampling_hash(parser: Parser, seed: int) -> Parser:
    """Wrap a parser to add the holdout sampling hash, so that it is stored with the records."""
    return lambda lines: with_sampling_hash(parser(lines), seed)


def write_raw_inputs(
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    job_dir: str,
    seed: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Ingest both raw files under `job_dir`, and return the typed ratings and the catalogue.

    If `seed` is given, the ratings include the sampling hash for a later holdout split with that seed.
    """
    ratings_parser = (
        parse_ratings
        if seed is None
        else parser_with_sampling_hash(parse_ratings, seed)
    )
    ratings, movies = run_concurrently(
        rating_lines.sparkSession,
        lambda: write_parsed(rating_lines, ratings_parser, f"{job_dir}/ratings"),
        lambda: write_parsed(movie_lines, parse_movies, f"{job_dir}/movies"),
    )
    return ratings.records, movies.records.drop("line_id")
