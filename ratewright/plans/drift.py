"""Monitor a feed for drift. The output directory contains `profile` and `report`, published independently.

The reference profile is stored when a model is fitted. The report can then be refreshed as the feed grows,
without rereading the training ratings.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators.drift import (
    class_counts,
    class_shifts,
    largest_shifts,
    weekly_class_counts,
    weekly_drift,
)
from ratewright.storage.parquet import write_table, write_tables
from ratewright.storage.scratch import materialize
from ratewright.storage.versions import VersionedDirectory

PROFILE_SCHEMA = "dimension string, label string, n bigint"


class DriftReport(NamedTuple):
    """The divergence per week and dimension, and the classes that contribute most to each."""

    weekly: DataFrame
    largest_shifts: DataFrame


def store_profile(ratings: DataFrame, movies: DataFrame, out_dir: str) -> DataFrame:
    """Publish the training rating counts by star rating, movie, movie age and tag."""
    with VersionedDirectory(
        ratings.sparkSession, f"{out_dir}/profile"
    ).publish() as version_dir:
        return write_table(class_counts(ratings, movies), f"{version_dir}/counts")


def load_profile(spark: SparkSession, out_dir: str) -> DataFrame:
    """Load the latest published profile from `out_dir`."""
    version_dir = VersionedDirectory(spark, f"{out_dir}/profile").current()
    return spark.read.schema(PROFILE_SCHEMA).parquet(f"{version_dir}/counts")


def report_drift(feed: DataFrame, movies: DataFrame, out_dir: str) -> DriftReport:
    """Publish the feed's weekly divergence from the stored profile, and the classes with the largest shifts."""
    spark = feed.sparkSession
    profile = load_profile(spark, out_dir)
    with VersionedDirectory(spark, f"{out_dir}/report").publish() as version_dir:
        shifts = materialize(class_shifts(weekly_class_counts(feed, movies), profile))
        tables = DriftReport(weekly_drift(shifts), largest_shifts(shifts))
        return DriftReport(**write_tables(tables._asdict(), version_dir))
