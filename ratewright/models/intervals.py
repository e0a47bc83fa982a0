"""Prediction intervals with a target coverage, calibrated on leave-one-out errors (the jackknife).

In-sample errors underestimate the error on new ratings, especially where a user-tag effect is based on few ratings.
Leave-one-out errors avoid this bias and need no holdout set. They are aggregated into a histogram per user and movie
activity band, with 0.01-star bins. The histogram stays small at any input size and yields margins for any coverage.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    isnotnull,
    lit,
    when,
)

from ratewright.functions.ages import bucketize
from ratewright.functions.stars import MAX_STARS, MIN_STARS, clip
from ratewright.models.evaluation import ACTIVITY_BANDS
from ratewright.operators.lookup import lookup
from ratewright.operators.tallies import rated

COVERAGE_PERCENT = 90
STEPS_PER_STAR = 100
# Floating-point tolerance in stars: a value this close to a boundary is treated as equal to it.
ROUNDING_TOLERANCE = 1e-8
BAND_COLUMNS = ["user_band", "movie_band"]


def count_errors(loo_predictions: DataFrame) -> DataFrame:
    """Build an error histogram of `leave_one_out_predictions`: the count `n` per `BAND_COLUMNS` and bin (`step`).

    The error is the rating minus the prediction. A user's repeated ratings of a movie count once, using their mean.
    """
    error_bin = floor(
        (col("mean_rating") - col("pred") + ROUNDING_TOLERANCE) * STEPS_PER_STAR
    )
    counts = (
        _with_bands(loo_predictions)
        .groupBy(*BAND_COLUMNS, error_bin.alias("step"))
        .agg(count("pred").alias("n"))
    )
    return counts.filter("n > 0")


def compute_interval_margins(
    error_counts: DataFrame, percent: int = COVERAGE_PERCENT
) -> DataFrame:
    """Compute the error count `n` and the margins `below` and `above` for `percent` coverage, per `BAND_COLUMNS`.

    Intervals are equal-tailed, and the margins are rounded outwards to bin edges. They are null if there are too few
    errors to estimate the tail quantiles: fewer than 19 for 90 percent.
    """
    if percent not in range(1, 100):
        raise ValueError("percent must be a whole number from 1 to 99")
    band_window = Window.partitionBy(*BAND_COLUMNS)
    cumulative = error_counts.withColumns(
        {
            "last": F.sum("n").over(band_window.orderBy("step")),
            "total": F.sum("n").over(band_window),
        }
    )
    # A new error is equally likely to take any of the total + 1 ranks among the observed errors.
    tail_rank = expr(f"(total + 1) * {100 - int(percent)} DIV 200")

    def bin_at_rank(rank: Column) -> Column:
        return F.max(
            when(rank.between(col("last") - col("n") + 1, col("last")), col("step"))
        )

    return cumulative.groupBy(*BAND_COLUMNS).agg(
        F.sum("n").alias("n"),
        (bin_at_rank(tail_rank) / STEPS_PER_STAR).alias("below"),
        ((bin_at_rank(col("total") + 1 - tail_rank) + 1) / STEPS_PER_STAR).alias(
            "above"
        ),
    )


def with_intervals(scored: DataFrame, stored_margins: DataFrame) -> DataFrame:
    """Add `BAND_COLUMNS`, `low` and `high` to rows with `pred`, `user_n` and `movie_n`.

    Intervals are clipped to the rating scale and span the full scale in bands without margins. Null if `pred` is null.
    """

    def interval_bound(margin_col: str, default: float) -> Column:
        clipped = clip(col("pred") + col(margin_col), MAX_STARS, MIN_STARS)
        return when(isnotnull("pred"), coalesce(clipped, lit(default)))

    margins = stored_margins.selectExpr(
        *BAND_COLUMNS, "below AS _below", "above AS _above"
    )
    bounds = {
        "low": interval_bound("_below", MIN_STARS),
        "high": interval_bound("_above", MAX_STARS),
    }
    return (
        lookup(_with_bands(scored), margins, BAND_COLUMNS)
        .withColumns(bounds)
        .drop("_below", "_above")
    )


def coverage(intervals: DataFrame) -> DataFrame:
    """Compute miss counts, coverage and mean width per `BAND_COLUMNS`, over the `n` rated rows with an interval."""
    too_low = col("rating") < col("low") - ROUNDING_TOLERANCE
    too_high = col("rating") > col("high") + ROUNDING_TOLERANCE
    return (
        rated(intervals)
        .filter("pred IS NOT NULL")
        .groupBy(*BAND_COLUMNS)
        .agg(
            count("*").alias("n"),
            count_if(too_low).alias("n_below"),
            count_if(too_high).alias("n_above"),
            avg((~too_low & ~too_high).cast("int")).alias("coverage"),
            avg(col("high") - col("low")).alias("mean_width"),
        )
    )


def _with_bands(df: DataFrame) -> DataFrame:
    counts = [coalesce(name, lit(0)) for name in ("user_n", "movie_n")]
    return df.withColumns(
        {
            name: bucketize(n, ACTIVITY_BANDS)
            for name, n in zip(BAND_COLUMNS, counts, strict=True)
        }
    )
