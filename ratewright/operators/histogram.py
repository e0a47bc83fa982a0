"""Equal-width histograms of ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, sequence, when


def histogram(counts: DataFrame, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Bin a small frequency table (`by`, `rating`, `n`) into rows of `bin`, `centre` and `n`.

    The bin width is the rating range divided by (`bins` - 1). Bins are right-closed, centred on multiples of the
    width and shared by all groups. Empty bins have a count of 0. If all ratings are equal, the only bin is bin 0.
    """
    if bins < 2:
        raise ValueError(f"a histogram needs at least two bins, not {bins}")
    global_window = Window.partitionBy()
    low, high = col("_low"), col("_high")
    span = high - low

    def bin_index(value: Column) -> Column:
        # Use a single division of exact operands, so that rounding cannot push a boundary value into the next bin.
        return (
            when(span > 0, ceil((value * (bins - 1) - span / 2) / span))
            .otherwise(0)
            .cast("int")
        )

    return (
        counts.withColumns(
            {
                "_low": F.min("rating").over(global_window),
                "_high": F.max("rating").over(global_window),
            }
        )
        .withColumn("bin", explode(sequence(bin_index(low), bin_index(high))))
        .groupBy(
            *by,
            "bin",
            when(span > 0, col("bin") * span / (bins - 1))
            .otherwise(low)
            .alias("centre"),
        )
        .agg(
            F.sum(
                when(bin_index(col("rating")) == col("bin"), col("n")).otherwise(0)
            ).alias("n")
        )
    )
