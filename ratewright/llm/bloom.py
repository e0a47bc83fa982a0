"""A Bloom filter built from DataFrame functions, used to drop non-matching rows before a shuffle join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from ratewright.sizing import is_small

# The low bits of a hash select a 64-bit cell. The six bits at each shift select one bit to set in that cell.
FILTER_CELLS = 2**21
FILTER_SHIFTS = (21, 27, 33, 39)


def maybe_among(df: DataFrame, build_df: DataFrame, key_hash: Column) -> DataFrame:
    """Return the rows of `df` whose 64-bit `key_hash` occurs in `build_df`, plus a few false positives.

    The broadcast filter has at most `FILTER_CELLS` rows, regardless of the size of `build_df`.
    """
    cell = pmod("_key_hash", lit(FILTER_CELLS))
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_key_hash, {shift}) & 63))"
            for shift in FILTER_SHIFTS
        )
    )
    cells = (
        build_df.withColumn("_key_hash", key_hash)
        .groupBy(cell.alias("_cell"))
        .agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (cell == col("_cell")) & (col("_bits").bitwiseAND(mask) == mask)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(broadcast(cells), might_contain, "left_semi")
        .drop("_key_hash")
    )


def bloom_filter_join(df: DataFrame, build_df: DataFrame, key: str) -> DataFrame:
    """Inner join for when few rows of `df` match. If `build_df` is large, prefilter `df` to reduce the shuffle."""
    return (
        df if is_small(build_df) else maybe_among(df, build_df, xxhash64(key))
    ).join(build_df, key)
