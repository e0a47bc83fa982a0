"""Deduplicate ratings to the latest per key, and compare sets of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

from ratewright.operators.lookup import lookup
from ratewright.storage.scratch import materialize


def latest_rating(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the latest `event_id`, `rating` and `ts` per key, by greatest ts, then event id, then rating.

    Nulls sort lowest. Using an aggregate allows map-side combining, however many duplicates a key has.
    """
    latest_df = rows.groupBy(*keys).agg(
        F.max(struct("ts", "event_id", "rating")).alias("winner")
    )
    return latest_df.select(*keys, "winner.event_id", "winner.rating", "winner.ts")


def null_safe_anti_join(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Anti-join `rows` against `other` on all common columns, treating nulls as equal.

    `other` is assumed to be the larger side. As long as `rows` is small, `other` is filtered without a shuffle.
    """
    common_cols = [name for name in rows.columns if name in other.columns]
    # Struct comparison is null-safe. The leading hash gives a sort-merge join a numeric sort key.
    keys = {"_hash": xxhash64(*common_cols), "_shared": struct(*common_cols)}
    keyed_df = rows.withColumns(keys)
    matched_keys = lookup(
        other.withColumns(keys).select(*keys),
        keyed_df.select(*keys).distinct(),
        list(keys),
        "left_semi",
    )
    return lookup(
        keyed_df, materialize(matched_keys.distinct()), list(keys), "left_anti"
    ).drop(*keys)
