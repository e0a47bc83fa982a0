"""Size estimation, partition sizing and the helpers that move data between the driver and executors."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MIN_PARTITION_BYTES = 2**20
# 4 MiB of Parquet holds half a million ratings, whose aggregates per user and tag use about 100 MB of memory.
SCANNED_BYTES_PER_TASK = 2**22
# Spark's limit on the number of buckets.
MAX_PARTITIONS = 100_000


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes without running a job. Joins inflate it."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(rows: DataFrame) -> bool:
    """Whether `rows` fit under the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimated_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's `spark.sql.shuffle.partitions`."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(rows: DataFrame, at_least: int = 1) -> int:
    """Return the session's shuffle partition count, reduced for small inputs to as few as one per core."""
    spark = rows.sparkSession
    target_partitions = max(
        estimated_bytes(rows) // MIN_PARTITION_BYTES,
        spark.sparkContext.defaultParallelism,
        at_least,
    )
    return min(target_partitions, shuffle_partitions(spark))


def needed_partitions(rows: DataFrame) -> int:
    """Return the partition count for the source files of `rows` at `SCANNED_BYTES_PER_TASK`. Joins do not inflate it."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    # Deduplicate relations so that a table scanned several times is counted once.
    relations = {
        scan.relation().hashCode(): scan.relation()
        for scan in scans
        if scan.nodeName() == "LogicalRelation"
    }
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    scanned_bytes = sum(
        size
        for relation in relations.values()
        if (size := relation.sizeInBytes()) < default_size
    )
    return min(math.ceil(scanned_bytes / SCANNED_BYTES_PER_TASK), MAX_PARTITIONS)


def partition_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` to bound the task size of a stage whose memory use far exceeds its input size.

    AQE sizes partitions by shuffle bytes and never exceeds the session's partition count, so it only sizes small inputs.
    """
    num_partitions = bounded_partitions(rows)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def get_fixed_partition_count(rows: DataFrame) -> int | None:
    """Return the partition count set by `partition_by` if `rows` still has it, otherwise None."""
    num_partitions = bounded_partitions(rows)
    if (
        num_partitions
        and rows._jdf.queryExecution().sparkPlan().outputPartitioning().numPartitions()
        == num_partitions
    ):
        return num_partitions
    return None


def bounded_partitions(rows: DataFrame) -> int | None:
    """Round `needed_partitions` up to a multiple of the core count, or return None if it does not exceed that count."""
    min_partitions = needed_partitions(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        min(math.ceil(min_partitions / num_cores) * num_cores, MAX_PARTITIONS)
        if min_partitions > num_cores
        else None
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising ValueError instead of truncating if it exceeds `limit` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow avoids starting Python workers to scan it."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
