"""Mitigate data skew by salting hot keys across tasks."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, IntegralType

from ratewright.sizing import shuffle_partitions

SAMPLE_FRACTION = 0.002
ROWS_PER_SALT = 20_000
MIN_LISTED_KEYS = 1_000
SALTS_PER_PARTITION = 8

SALT = "_salt"
TICKET = "_ticket"


def with_salt_id(df: DataFrame) -> DataFrame:
    """Add a salt id, a per-row hash used to spread even identical rows across salts.

    It must be deterministic across task retries, which rules out random numbers and counters.
    Parquet scans use the row index within the file. Other inputs use the partition id and integer columns.
    """
    if _is_parquet_scan(df):
        return df.withColumn(TICKET, F.hash(df.metadataColumn("_metadata").row_index))
    integer_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    return df.withColumn(TICKET, F.hash(spark_partition_id(), *integer_cols))


def sample_for_skew_detection(df: DataFrame) -> DataFrame:
    """Return a small sample for partitioning decisions. Results must not depend on it."""
    return df.sample(SAMPLE_FRACTION, seed=0)


def _is_parquet_scan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


@dataclass(frozen=True)
class Salting:
    """The hashes of a table's hot keys, and the number of salts per hot key."""

    key_types: dict[str, DataType]
    hot_hashes: list[int]
    salts: int

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], partitions: int | None = None
    ) -> "Salting":
        """Detect keys with more than `ROWS_PER_SALT` rows, using one sampled scan of the key columns.

        An explicit `partitions` count allows up to that many salts, even if the session has few shuffle partitions.
        """
        counts = (
            sample_for_skew_detection(df.select(*keys))
            .groupBy(xxhash64(*keys).alias("key_hash"))
            .count()
        )
        return cls._of_hottest(
            counts, ROWS_PER_SALT * SAMPLE_FRACTION, df, keys, partitions
        )

    @classmethod
    def of_counts(cls, counts: DataFrame, keys: Sequence[str]) -> "Salting":
        """Detect hot keys from precomputed row counts `n` per key, without scanning the source rows."""
        hashed_counts = counts.select(
            xxhash64(*keys).alias("key_hash"), col("n").alias("count")
        )
        return cls._of_hottest(hashed_counts, ROWS_PER_SALT, counts, keys)

    @classmethod
    def _of_hottest(
        cls,
        counts: DataFrame,
        rows_per_salt: float,
        df: DataFrame,
        keys: Sequence[str],
        partitions: int | None = None,
    ) -> "Salting":
        """Select the hottest keys. The limit scales with the cluster, so a key beyond it holds under 1/8 of a partition."""
        max_salts = max(
            SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession), partitions or 0
        )
        sorted_counts = counts.filter(col("count") > rows_per_salt).orderBy(
            desc("count")
        )
        hot_keys = sorted_counts.limit(max(MIN_LISTED_KEYS, max_salts)).collect()
        required_salts = (
            math.ceil(hot_keys[0]["count"] / rows_per_salt) if hot_keys else 1
        )
        key_types = {key: df.schema[key].dataType for key in keys}
        return cls(
            key_types,
            [row.key_hash for row in hot_keys],
            min(required_salts, max_salts),
        )

    @property
    def join_keys(self) -> list[str]:
        """The key columns, plus the salt column if any key is hot."""
        return [*self.key_types, SALT] if self.hot_hashes else list(self.key_types)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign a salt to each hot-key row, based on its salt id."""
        if not self.hot_hashes:
            return df
        return df.withColumn(SALT, pmod(TICKET, self._salts_of_key()))

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate each hot-key row of the lookup table once per salt."""
        if not self.hot_hashes:
            return table
        return table.withColumn(
            SALT, explode(sequence(lit(0), self._salts_of_key() - 1))
        )

    def is_hot(self) -> Column:
        """Return a non-null boolean column that is true for rows with a hot key."""
        keys = ", ".join(
            f"CAST(`{key}` AS {data_type.simpleString()})"
            for key, data_type in self.key_types.items()
        )
        hashes = ", ".join(f"{value}L" for value in self.hot_hashes)
        return expr(f"xxhash64({keys}) IN ({hashes})" if hashes else "false")

    def _salts_of_key(self) -> Column:
        return when(self.is_hot(), self.salts).otherwise(1)
