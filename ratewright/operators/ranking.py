"""Row numbers, top-k with ties and Pareto tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    rank,
    row_number,
    spark_partition_id,
)

from ratewright.functions import ColumnOrName
from ratewright.operators.salting import TICKET, with_salt_id
from ratewright.sizing import partitions_for
from ratewright.storage.scratch import materialize


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str] = (),
    name: str = "place",
) -> DataFrame:
    """Add a 1-based bigint row number, for tables and groups of any size. Group columns must not be null.

    A window function would sort each group in a single task. Instead, rows are evenly range-partitioned,
    numbered within each partition and then offset by the sizes of the preceding partitions. Even
    identical rows can be split across partitions.
    """
    partitioned_df = (
        with_salt_id(df)
        .repartitionByRange(partitions_for(df), *within, *order_by, TICKET)
        .sortWithinPartitions(*within, *order_by)
        .select(
            *df.columns,
            spark_partition_id().alias("_slice"),
            monotonically_increasing_id().alias(name)
        )
    )
    return apply_slice_offsets(partitioned_df, ["_slice"], name, within).select(
        *df.columns, name
    )


def apply_slice_offsets(
    df: DataFrame,
    slice_cols: Sequence[str],
    counter_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Convert `counter_col`, which is consecutive within each slice, to a 1-based sequence across slices.

    The input is materialized first, because recomputing it might assign rows to different slices.
    """
    keys = [*within, *slice_cols]
    materialized_df = materialize(df)
    cumulative_window = Window.partitionBy(*within).orderBy(*slice_cols)
    offsets_df = materialize(
        materialized_df.groupBy(*keys)
        .agg(count("*").alias("_size"), F.max(counter_col).alias("_last"))
        .select(
            *keys,
            (F.sum("_size").over(cumulative_window) - col("_last")).alias("_shift")
        )
    )
    return (
        materialized_df.join(offsets_df, keys)
        .withColumn(counter_col, col(counter_col) + col("_shift"))
        .drop("_shift")
    )


def rank_by_count(summary_df: DataFrame, key: str) -> DataFrame:
    """Add `place` to a small summary (stars, years, ages), ordered by `n` descending, then by key with nulls last."""
    return summary_df.withColumn(
        "place", row_number().over(Window.orderBy(desc("n"), asc_nulls_last(key)))
    )


def pareto(summary_df: DataFrame, key: str) -> DataFrame:
    """Rank a small summary by `n` and add each row's percentage, running count and running percentage."""
    running_count = F.sum("n").over(Window.orderBy("place"))
    total = F.sum("n").over(Window.partitionBy())
    return rank_by_count(summary_df, key).select(
        key,
        "place",
        "n",
        running_count.alias("running_n"),
        (col("n") * 100.0 / total).alias("pct"),
        (running_count * 100.0 / total).alias("running_pct"),
    )


def top_with_ties(df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Return the top `k` rows by `value_col`, including ties, with their rank in `place`.

    Only the `k` highest values are ranked and broadcast, so any number of rows can tie at the cutoff.
    """
    top_values_df = df.select(value_col).orderBy(desc(value_col)).limit(k)
    ranks_df = top_values_df.withColumn(
        "place", rank().over(Window.orderBy(desc(value_col)))
    ).distinct()
    return df.join(broadcast(ranks_df), value_col).select(*df.columns, "place")
