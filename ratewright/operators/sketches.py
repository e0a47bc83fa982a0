"""Approximate statistics from fixed-size, mergeable sketches, for exploring logs too large to count exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    xxhash64,
)

from ratewright.functions.dates import review_year
from ratewright.operators.tallies import count_by

# 2**14 registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
POPULAR_SHARE = 0.002


def distinct_counts_by_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return exact `n_rows` and approximate distinct counts of users, movies and genre combinations per `period`.

    A period is a review year, `unknown` for a null timestamp, or `all`, which merges the yearly sketches.
    User ids are never shuffled.
    """
    ratings_with_year = ratings.withColumn("review_yr", review_year())
    user_sketches = ratings_with_year.groupBy("review_yr").agg(
        hll_sketch_agg("user_id", HLL_LOG_REGISTERS).alias("users")
    )
    # HLL sketches ignore empty strings, so hash the genre combinations first.
    genre_hashes = movies.filter("genres IS NOT NULL").select(
        "movie_id", xxhash64("genres").alias("combination")
    )
    movie_sketches = (
        count_by(ratings_with_year, "review_yr", "movie_id")
        .join(genre_hashes, "movie_id", "left")
        .groupBy("review_yr")
        .agg(
            F.sum("n").alias("n"),
            hll_sketch_agg("movie_id", HLL_LOG_REGISTERS).alias("movies"),
            hll_sketch_agg("combination", HLL_LOG_REGISTERS).alias(
                "genre_combinations"
            ),
        )
    )
    periods = array(
        coalesce(col("review_yr").cast("string"), lit("unknown")), lit("all")
    )
    overall_placeholder = ratings.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("period")
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"n_{name}")
        for name in ("users", "movies", "genre_combinations")
    ]
    return (
        user_sketches.unionByName(movie_sketches, allowMissingColumns=True)
        .withColumn("period", explode(periods))
        .unionByName(overall_placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(coalesce(F.sum("n"), lit(0)).alias("n_rows"), *estimates)
    )


def quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return one row per group and `pct`, with the group size `n` and that percentile, accurate to `rank_error`."""
    estimates = percentile_approx(
        value_col,
        [percentile / 100 for percentile in percentiles],
        round(1 / rank_error),
    )
    return (
        df.groupBy(group_col)
        .agg(count("*").alias("n"), estimates.alias("estimates"))
        .select(
            group_col,
            "n",
            inline(arrays_zip(lit(list(percentiles)), "estimates")).alias(
                "pct", value_col
            ),
        )
        .select(group_col, "pct", "n", value_col)
    )


def heavy_hitters(
    df: DataFrame, key: str, min_share: float = POPULAR_SHARE
) -> DataFrame:
    """Return the keys that account for at least `min_share` of the rows, with their counts `n`.

    A frequent-items sketch yields at most 2 / `min_share` candidates, including every true heavy hitter.
    A second scan counts only those, so the long tail of keys is never shuffled.
    """
    candidates = df.freqItems([key], min_share / 2).select(
        explode(f"{key}_freqItems").alias("candidate")
    )
    counts = count_by(
        df.join(broadcast(candidates), col(key) == col("candidate"), "left"),
        "candidate",
    )
    return (
        counts.withColumn("share", col("n") / F.sum("n").over(Window.partitionBy()))
        .filter(isnotnull("candidate") & (col("share") >= min_share))
        .select(col("candidate").alias(key), "n")
    )
