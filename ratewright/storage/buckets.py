"""Parquet tables bucketed by their join key, so that joins on that key do not shuffle them.

Spark only supports bucketing through the catalog, so each table is registered temporarily while it is
written or opened. The tables are external, so dropping them leaves the data files in place.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratewright.sizing import get_fixed_partition_count, partitions_for
from ratewright.storage.files import HadoopPath

MAX_LISTED_KEYS = 256


def write_bucketed(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write one sorted file per bucket under a new `path`. The bucket count scales with the size of `df`."""
    num_buckets = get_fixed_partition_count(df) or partitions_for(df)
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    # Qualify the path, since the catalog resolves relative paths against the warehouse directory.
    table_dir = HadoopPath(df.sparkSession, f"{path}/buckets-{num_buckets}").qualified()
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=table_dir)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str]
) -> DataFrame:
    """Read a table written by `write_bucketed` with the same `keys`."""
    (table_dir,) = HadoopPath(spark, f"{path}/buckets-*").matches()
    bucket_spec = (
        f"CLUSTERED BY ({', '.join(keys)}) INTO {table_dir.rpartition('-')[2]} BUCKETS"
    )
    location = table_dir.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a stored table to the given distinct `keys`. A table bucketed by that key is not shuffled.

    A small key set is pushed down as an IN filter, which enables bucket pruning and skipping of sorted row groups.
    """
    (key_col,) = keys.columns
    key_values = [row[key_col] for row in keys.limit(MAX_LISTED_KEYS + 1).collect()]
    if len(key_values) <= MAX_LISTED_KEYS:
        return table.filter(col(key_col).isin(key_values))
    return table.join(keys, key_col, "left_semi")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.ratewright_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
