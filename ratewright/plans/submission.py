"""Build the training and validation sets and a submission template from the raw files."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ratewright.functions.draws import DEFAULT_SEED
from ratewright.operators.holdout import HOLDOUT_FRACTION, with_sampling_hash
from ratewright.plans.exports import write_exports
from ratewright.plans.ingest import write_raw_inputs
from ratewright.plans.sets import write_splits
from ratewright.sources.csv_files import BLANK, write_csv
from ratewright.storage.scratch import materialize
from ratewright.storage.versions import VersionedDirectory


class SubmissionSet(NamedTuple):
    """The stored splits and the submission template read back from CSV (validation pairs with null ratings)."""

    training: DataFrame
    validation: DataFrame
    submission: DataFrame


def prepare_submission(
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    out_dir: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> SubmissionSet:
    """Ingest the raw lines, export them as CSV and split the export into training and validation sets.

    The split is computed from a single read of the exported CSV files, so consumers of the export can reproduce it.
    """
    spark = rating_lines.sparkSession
    with VersionedDirectory(spark, out_dir).publish() as version_dir:
        ratings, movies = write_raw_inputs(rating_lines, movie_lines, version_dir)
        exported = materialize(
            with_sampling_hash(
                write_exports(ratings, movies, version_dir).enriched, seed
            )
        )
        training, validation = write_splits(exported, None, version_dir, fraction, seed)
        template = validation.select(
            "user_id", "movie_id", lit(None).cast("double").alias("rating")
        )
        return SubmissionSet(
            training,
            validation,
            write_csv(template, f"{version_dir}/submission.csv", null=BLANK),
        )
