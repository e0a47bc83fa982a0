"""Save and load fitted effects. A model left partially written by an interrupted save is never loaded."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ratewright.concurrency import run_concurrently
from ratewright.models.additive import FittedEffects
from ratewright.storage.buckets import read_bucketed, filter_by_keys, write_bucketed
from ratewright.storage.versions import VersionedDirectory

_SCHEMAS = {
    "header": "mu double, tables array<string>",
    "movie": "movie_id bigint, n bigint, effect double",
    "user": "user_id bigint, n bigint, effect double",
    "time": "kind string, level int, n bigint, effect double",
    "genre": "genre string, n bigint, effect double",
    "taste": "user_id bigint, tastes map<string, struct<n: bigint, effect: double>>",
}
# Tables that scale with the number of users are bucketed by `user_id`.
_USER_KEYED_TABLES = ("user", "taste")


def save_model(spark: SparkSession, effects: FittedEffects, path: str) -> None:
    """Atomically publish the global mean and all effect tables, replacing the model at `path`."""

    def write_table(name: str, df: DataFrame) -> None:
        if name in _USER_KEYED_TABLES:
            write_bucketed(
                df.select(StructType.fromDDL(_SCHEMAS[name]).names),
                f"{version_dir}/{name}",
                ["user_id"],
            )
        else:
            df.write.parquet(f"{version_dir}/{name}")

    table_names = lit(list(effects.tables)).cast("array<string>")
    header = spark.range(1, numPartitions=1).select(
        effects.mu.alias("mu"), table_names.alias("tables")
    )
    with VersionedDirectory(spark, path).publish() as version_dir:
        run_concurrently(
            spark,
            *[
                partial(write_table, *item)
                for item in {"header": header, **effects.tables}.items()
            ],
        )


def load_model(spark: SparkSession, path: str) -> FittedEffects:
    """Load the latest complete model version at `path`."""
    version_dir = VersionedDirectory(spark, path).current()

    def read_table(name: str) -> DataFrame:
        if name in _USER_KEYED_TABLES:
            return read_bucketed(
                spark, f"{version_dir}/{name}", _SCHEMAS[name], ["user_id"]
            )
        return spark.read.schema(_SCHEMAS[name]).parquet(f"{version_dir}/{name}")

    mu, table_names = read_table("header").first()
    return FittedEffects(
        lit(mu).cast("double"), {name: read_table(name) for name in table_names}
    )


def filter_model_to_batch(model: FittedEffects, batch: DataFrame) -> FittedEffects:
    """Filter a loaded model to the users in `batch`, so that scoring shuffles no more rows than the batch has."""
    user_ids = batch.select("user_id").distinct()
    filtered = {
        name: filter_by_keys(df, user_ids)
        for name, df in model.tables.items()
        if name in _USER_KEYED_TABLES
    }
    return replace(model, tables={**model.tables, **filtered})
