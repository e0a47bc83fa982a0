"""Export the catalogue and the enriched ratings as CSV."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, lit, nullif, struct, to_json, xxhash64

from ratewright.concurrency import run_concurrently
from ratewright.operators.features import enrich
from ratewright.sources.csv_files import NA, write_csv
from ratewright.storage.versions import VersionedDirectory


class CsvExport(NamedTuple):
    """Both exports as read back from their files."""

    movies: DataFrame
    enriched: DataFrame


def export_csv(ratings: DataFrame, movies: DataFrame, out_dir: str) -> CsvExport:
    """Publish `movies.csv` and `enriched.csv`, the ratings with their movie's title and genres."""
    with VersionedDirectory(ratings.sparkSession, out_dir).publish() as version_dir:
        return write_exports(ratings, movies, version_dir)


def write_exports(ratings: DataFrame, movies: DataFrame, job_dir: str) -> CsvExport:
    """Write both exports under `job_dir`."""
    exports = run_concurrently(
        ratings.sparkSession,
        lambda: _write_and_verify_catalogue(movies, f"{job_dir}/movies.csv"),
        lambda: write_csv(enrich(ratings, movies), f"{job_dir}/enriched.csv"),
    )
    return CsvExport(*exports)


def _write_and_verify_catalogue(movies: DataFrame, path: str) -> DataFrame:
    """Write the catalogue and raise if it does not round-trip. It contains every string value in both exports."""
    reloaded = write_csv(movies, path)
    text_columns = [nullif(name, lit(NA)).alias(name) for name in ("title", "genres")]
    row_hash = xxhash64(to_json(struct("movie_id", *text_columns)))
    # Hashes of rows present in both tables cancel under XOR, so a nonzero result indicates a mismatch.
    if movies.unionByName(reloaded).agg(bit_xor(row_hash)).first()[0]:
        raise ValueError(
            f"the catalogue does not read back unchanged from {path}; does a text hold a line break?"
        )
    return reloaded
