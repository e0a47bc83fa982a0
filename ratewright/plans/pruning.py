"""Prune a training set and report the validation users left without training data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from ratewright.operators.cohorts import (
    DEFAULT_RULES,
    CohortRules,
    filter_informative_users,
    unseen_users,
)
from ratewright.operators.tallies import count_by, rated
from ratewright.storage.parquet import write_table
from ratewright.storage.versions import VersionedDirectory


def prune_and_check(
    training: DataFrame,
    validation: DataFrame,
    out_dir: str,
    rules: CohortRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish `training` without inactive and low-variance users, and return the validation users missing from it.

    `n_test` is the user's validation rating count, and `n_before` is their training rating count before pruning.
    """
    with VersionedDirectory(training.sparkSession, out_dir).publish() as version_dir:
        pruned = write_table(
            filter_informative_users(training, rules), f"{version_dir}/training"
        )
    return (
        unseen_users(validation, pruned)
        .withColumnRenamed("n", "n_test")
        .join(count_by(rated(training), "user_id"), "user_id", "left")
        .select("user_id", "n_test", coalesce("n", lit(0)).alias("n_before"))
    )
