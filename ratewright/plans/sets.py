"""Split the ratings once and persist the training and validation sets, so downstream jobs need no raw input.

Each stored row includes its `line_id` and is denormalized with the movie's title and genres.
"""

from pyspark.sql import DataFrame, SparkSession

from ratewright.concurrency import run_concurrently
from ratewright.functions.draws import DEFAULT_SEED
from ratewright.operators.features import enrich
from ratewright.operators.holdout import (
    HOLDOUT_FRACTION,
    Split,
    split_holdout,
    flag_known_ids,
    split_by_known_flag,
)
from ratewright.plans.ingest import (
    parser_with_sampling_hash,
    write_parsed,
    write_raw_inputs,
)
from ratewright.sources.lines import parse_usable_export
from ratewright.sources.tables import RATINGS_SCHEMA
from ratewright.storage.parquet import write_table
from ratewright.storage.versions import VersionedDirectory

SPLIT_SCHEMA = f"line_id bigint, {RATINGS_SCHEMA}, title string, genres string"


def split_raw_files(
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    out_dir: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Parse the raw lines, quarantine malformed ones, and publish the training and validation sets."""
    with VersionedDirectory(
        rating_lines.sparkSession, out_dir
    ).publish() as version_dir:
        return write_splits(
            *write_raw_inputs(rating_lines, movie_lines, version_dir, seed),
            version_dir,
            fraction,
            seed,
        )


def split_export(
    export_lines: DataFrame,
    out_dir: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> tuple[Split, DataFrame]:
    """Publish training and validation sets from a CSV export's usable records, and quarantine all other lines."""
    with VersionedDirectory(
        export_lines.sparkSession, out_dir
    ).publish() as version_dir:
        records, quarantine = write_parsed(
            export_lines,
            parser_with_sampling_hash(parse_usable_export, seed),
            f"{version_dir}/export",
        )
        return write_splits(records, None, version_dir, fraction, seed), quarantine


def load_splits(spark: SparkSession, out_dir: str) -> Split:
    """Load the latest complete splits published by `split_raw_files`, `split_export` or `prepare_submission`."""
    return _read_splits(spark, VersionedDirectory(spark, out_dir).current())


def write_splits(
    ratings: DataFrame,
    movies: DataFrame | None,
    version_dir: str,
    fraction: float,
    seed: int,
) -> Split:
    """Split the ratings and write them to `training` and `validation` under `version_dir`.

    The initial training rows are written directly to their final location. Their ids are then cheap to read back
    to find the holdout rows with an unseen user or movie, which are moved into training.
    """
    spark = ratings.sparkSession
    initial_training, holdout = split_holdout(ratings, ["line_id"], fraction, seed)
    stored_training = write_table(
        enrich(initial_training, movies), f"{version_dir}/training"
    )
    cold_start, validation = split_by_known_flag(
        flag_known_ids(holdout, stored_training)
    )
    run_concurrently(
        spark,
        lambda: enrich(cold_start, movies).write.parquet(
            f"{version_dir}/training", mode="append"
        ),
        lambda: enrich(validation, movies).write.parquet(f"{version_dir}/validation"),
    )
    return _read_splits(spark, version_dir)


def _read_splits(spark: SparkSession, version_dir: str) -> Split:
    return Split(
        *[
            spark.read.schema(SPLIT_SCHEMA).parquet(f"{version_dir}/{name}")
            for name in Split._fields
        ]
    )
