"""Exact, reproducible train/validation split stratified by rating, with cold-start handling."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    row_number,
    substring,
    try_element_at,
    when,
)

from ratewright.concurrency import run_concurrently
from ratewright.functions import ColumnOrName, evaluate_once
from ratewright.functions.draws import DEFAULT_SEED, pair_hash
from ratewright.operators.lookup import lookup_all
from ratewright.operators.profiles import user_profiles
from ratewright.operators.ranking import with_row_number
from ratewright.operators.reshape import union_labelled
from ratewright.operators.salting import Salting
from ratewright.operators.tallies import (
    TrainingStats,
    count_by,
    merge_tallies,
    rated,
    aggregate_ratings,
    to_unit_stats,
)
from ratewright.sizing import collect_bounded
from ratewright.storage.scratch import materialize, materialize_all

HOLDOUT_FRACTION = 0.1
QUANTILE_GROUPS = 4
# A two-digit hex prefix gives 256 hash buckets per stratum.
LOT_DIGITS = 2
MAX_CENSUS_ROWS = 100_000
# Rank up to this many cutoff-bucket rows with a window function; use distributed ranking above it.
MAX_WINDOW_ROWS = 100_000


class Split(NamedTuple):
    """Disjoint training and validation sets. Every validation user and movie occurs in training."""

    training: DataFrame
    validation: DataFrame


class AggregatedSplit(NamedTuple):
    """A `Split` whose training set is aggregated to the statistics that models and reports need."""

    tallies: TrainingStats
    validation: DataFrame


def split_ratings(
    ratings: DataFrame,
    tiebreak_cols: Sequence[str] | None = None,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Sample a stratified holdout and move its cold-start rows to training. Each row lands in exactly one set."""
    return repair_holdout(*split_holdout(ratings, tiebreak_cols, fraction, seed))


def split_holdout(
    ratings: DataFrame,
    tiebreak_cols: Sequence[str] | None = None,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return the training and holdout rows from `assign_holdout`, before cold-start handling."""
    assigned_df = assign_holdout(ratings, tiebreak_cols, fraction, seed).drop("stratum")
    return assigned_df.filter("NOT held_out").drop("held_out"), assigned_df.filter(
        "held_out"
    ).drop("held_out")


def with_sampling_hash(ratings: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add the hash bucket column for this seed if it is missing. Rows stored with it are not rehashed."""
    if _lot(seed) in ratings.columns:
        return ratings
    return ratings.withColumn(
        _lot(seed), evaluate_once(substring(pair_hash(seed), 1, LOT_DIGITS))
    )


def assign_holdout(
    ratings: DataFrame,
    tiebreak_cols: Sequence[str] | None = None,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `stratum` and `held_out` to every row.

    Strata are the right-closed intervals between the distinct rating quartiles. In a stratum of n rows,
    exactly the first ceil(n * fraction) are held out, ordered by the seeded user-movie hash and then
    by `tiebreak_cols` (all columns by default). Rows with a null rating are never held out.

    To avoid sorting a whole stratum, rows are counted per bucket (hash prefix). Buckets before the
    cutoff bucket, where the quota is reached, are held out in full, and only the cutoff bucket is ranked
    and materialized. All other rows come from a filter on the input, which is not copied.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    hashed_df = with_sampling_hash(ratings, seed).withColumnRenamed(_lot(seed), "_lot")
    ratings = ratings.drop(_lot(seed))
    bucket_counts = collect_bounded(
        count_by(rated(hashed_df), "rating", "_lot"),
        MAX_CENSUS_ROWS,
        "pairs of rating and lot",
    )
    breaks, cutoff_buckets, quotas = _compute_stratum_cutoffs(
        bucket_counts, Fraction(str(fraction))
    )

    above_break_flags = [(col("rating") > value).cast("int") for value in breaks]
    stratified_df = hashed_df.withColumn(
        "stratum", when(col("rating").isNotNull(), sum(above_break_flags, lit(1)))
    )
    cutoff_bucket = try_element_at(lit(cutoff_buckets), col("stratum"))
    is_cutoff = col("_lot").eqNullSafe(cutoff_bucket)
    non_cutoff_df = stratified_df.filter(~is_cutoff).withColumn(
        "held_out", coalesce(col("_lot") < cutoff_bucket, lit(False))
    )

    order_by = ["_draw", *(tiebreak_cols or ratings.columns)]
    cutoff_df = stratified_df.filter(is_cutoff).withColumn("_draw", pair_hash(seed))
    if (
        sum(n for _, bucket, n in bucket_counts if bucket in cutoff_buckets)
        <= MAX_WINDOW_ROWS
    ):
        ranked_df = cutoff_df.withColumn(
            "_rank", row_number().over(Window.partitionBy("stratum").orderBy(*order_by))
        )
    else:
        ranked_df = with_row_number(
            cutoff_df, order_by, within=["stratum"], name="_rank"
        )
    assigned_cutoff_df = ranked_df.withColumn(
        "held_out", col("_rank") <= try_element_at(lit(quotas), col("stratum"))
    )

    columns = [*ratings.columns, "stratum", "held_out"]
    return non_cutoff_df.select(*columns).unionByName(
        materialize(assigned_cutoff_df.select(*columns))
    )


def flag_known_ids(df: DataFrame, training: DataFrame) -> DataFrame:
    """Add `known`: whether both the row's user and its movie have a rating in `training`."""
    return _flag_known_ids(
        df, *[rated(training).select(key).distinct() for key in ("movie_id", "user_id")]
    )


def repair_holdout(training: DataFrame, holdout: DataFrame) -> Split:
    """Move holdout rows with an unknown user or movie into training, in one pass."""
    cold_start_df, validation = split_by_known_flag(
        flag_known_ids(holdout.select(*training.columns), training)
    )
    return Split(training.unionByName(cold_start_df), validation)


def repair_and_aggregate(
    training: DataFrame,
    holdout: DataFrame,
    movies: DataFrame,
    *movie_keys: ColumnOrName,
) -> AggregatedSplit:
    """Like `repair_holdout`, but aggregate the training set. Movie stats are also grouped by `movie_keys`.

    The per-movie and per-user counts provide the known ids and identify the hot users. Cold-start rows are
    added to the movie stats, and share a single shuffle with the training rows to build the user profiles.
    """
    user_ids = union_labelled(
        {True: rated(training).select("user_id"), False: holdout.select("user_id")},
        "known",
    )
    movie_stats, user_counts = materialize_all(
        aggregate_ratings(training, "movie_id", *movie_keys),
        user_ids.groupBy("user_id").agg(
            count("*").alias("n"), F.max("known").alias("known")
        ),
    )
    known_ids = movie_stats.select("movie_id").distinct(), user_counts.filter(
        "known"
    ).select("user_id")
    (cold_start_df, validation), hot_users = run_concurrently(
        training.sparkSession,
        lambda: split_by_known_flag(
            _flag_known_ids(holdout.select(*training.columns), *known_ids)
        ),
        lambda: Salting.of_counts(user_counts, ["user_id"]),
    )
    movie_stats = movie_stats.unionByName(
        to_unit_stats(cold_start_df, "movie_id", *movie_keys)
    )
    training_stats = TrainingStats(
        movie_stats if movie_keys else merge_tallies(movie_stats, "movie_id"),
        user_profiles(training.unionByName(cold_start_df), movies, hot_users),
    )
    return AggregatedSplit(training_stats, validation)


def split_by_known_flag(flagged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize the output of `flag_known_ids` once and split it into (unknown, known) rows."""
    materialized_df = materialize(flagged_df)
    return materialized_df.filter("NOT known").drop("known"), materialized_df.filter(
        "known"
    ).drop("known")


def inner_quantile_breaks(
    counts: Mapping[float, int], num_groups: int = QUANTILE_GROUPS
) -> list[float]:
    """Return the distinct interpolated quantiles of a frequency table, excluding its minimum and maximum."""
    values = sorted(counts)
    if not values:
        return []
    cumulative_counts = list(accumulate(counts[value] for value in values))
    quantiles = set()
    for step in range(1, num_groups):
        position = Fraction(step * (cumulative_counts[-1] - 1), num_groups)
        lower, upper = (
            values[bisect_right(cumulative_counts, index)]
            for index in (math.floor(position), math.ceil(position))
        )
        quantiles.add(lower + (upper - lower) * float(position % 1))
    return sorted(quantiles - {values[0], values[-1]})


def _lot(seed: int) -> str:
    return f"lot_of_seed_{seed}"


def _flag_known_ids(
    df: DataFrame, movie_ids: DataFrame, user_ids: DataFrame
) -> DataFrame:
    lookup_tables = [
        (movie_ids.withColumn("_seen_movie", lit(True)), "movie_id"),
        (user_ids.withColumn("_seen_user", lit(True)), "user_id"),
    ]
    is_known = isnotnull("_seen_movie") & isnotnull("_seen_user")
    return lookup_all(df, lookup_tables).select(*df.columns, is_known.alias("known"))


def _compute_stratum_cutoffs(
    bucket_counts: Sequence[tuple], fraction: Fraction
) -> tuple[list[float], list[str], list[int]]:
    """Return the inner breaks and, per stratum, the cutoff bucket and the number of rows to hold out from it."""
    rating_counts = Counter()
    for rating, _, n in bucket_counts:
        rating_counts[rating] += n
    breaks = inner_quantile_breaks(rating_counts)

    strata = [Counter() for _ in range(len(breaks) + 1)]
    for rating, bucket, n in bucket_counts:
        strata[bisect_left(breaks, rating)][bucket] += n
    cutoffs = [
        _find_cutoff(bucket_sizes, math.ceil(bucket_sizes.total() * fraction))
        for bucket_sizes in strata
    ]
    return breaks, [bucket for bucket, _ in cutoffs], [quota for _, quota in cutoffs]


def _find_cutoff(bucket_sizes: Mapping[str, int], quota: int) -> tuple[str, int]:
    for bucket in sorted(bucket_sizes):
        if quota <= bucket_sizes[bucket]:
            return bucket, quota
        quota -= bucket_sizes[bucket]
    return "", 0
