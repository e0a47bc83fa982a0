"""Per-user aggregates, computed with a single shuffle of the ratings.

In an arrival-ordered log, each user's rows are spread over many tasks, so map-side aggregation barely reduces them.
The ratings are therefore partitioned by user first, while the rows are narrow. The next stage explodes them by tag,
aggregates them and collects one map per user. The result can be joined on the user without another shuffle.

A hot user would overload a single task. Only the rows of hot users are pre-aggregated map-side and merged
in a second, small shuffle, before being partitioned with the rest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    isnotnull,
    map_filter,
    map_from_entries,
    posexplode_outer,
    struct,
    transform_values,
    when,
)

from ratewright.functions.genres import tags
from ratewright.operators.features import explode_tags
from ratewright.operators.lookup import lookup_all
from ratewright.operators.salting import Salting
from ratewright.operators.tallies import (
    merge_tallies,
    negate_stats,
    embedded_movie_columns,
    to_unit_stats,
)
from ratewright.sizing import partition_by

USER_PROFILE_SCHEMA = "user_id bigint, n bigint, total double, tastes map<string, struct<n: bigint, total: double>>"


def partition_stats_by_user(
    ratings: DataFrame, movies: DataFrame | None, *keys: str, hot: Salting | None = None
) -> DataFrame:
    """Return rating stats with `user_id`, `genres` and any extra keys, partitioned by user. Most rows cover one rating.

    Hot users are detected by sampling unless `hot` is given. They affect the execution plan, never the result.
    """
    unit_stats = to_unit_stats(
        ratings, "user_id", "movie_id", *embedded_movie_columns(ratings, movies), *keys
    )
    hot = hot or Salting.measure(ratings, ["user_id"])

    def with_genres(df: DataFrame) -> DataFrame:
        if movies is not None:
            df = lookup_all(
                df, [(movies.select("movie_id", "genres"), "movie_id")], bounded=True
            )
        return df.select("user_id", "genres", *keys, "n", "total")

    if not hot.hot_hashes:
        return partition_by(with_genres(unit_stats), "user_id")
    hot_user_stats = merge_tallies(
        with_genres(unit_stats.filter(hot.is_hot())), "user_id", "genres", *keys
    )
    return partition_by(
        with_genres(unit_stats.filter(~hot.is_hot())).unionByName(hot_user_stats),
        "user_id",
    )


def user_tag_stats(
    ratings: DataFrame, movies: DataFrame | None, *keys: str, hot: Salting | None = None
) -> DataFrame:
    """Aggregate ratings by user, tag (`genre`) and any extra keys. The result is partitioned by user."""
    return merge_tallies(
        explode_tags(partition_stats_by_user(ratings, movies, *keys, hot=hot), None),
        "user_id",
        "genre",
        *keys,
    )


def user_profiles(
    ratings: DataFrame, movies: DataFrame | None, hot: Salting | None = None
) -> DataFrame:
    """Return one row per user with their overall rating stats and `tastes`, a map from each rated tag to its stats.

    The map size is bounded by the tag vocabulary, regardless of the number of ratings. It lets a row be
    scored with one join on the user, instead of a join per tag followed by an aggregation.
    """
    exploded_df = partition_stats_by_user(ratings, movies, hot=hot).select(
        "*", posexplode_outer(tags()).alias("slot", "genre")
    )
    return _aggregate_tags_to_profiles(
        exploded_df.selectExpr("*", "n AS tag_n", "total AS tag_total"), "user_id"
    )


def merge_profiles(profiles: DataFrame, key: str = "user_id") -> DataFrame:
    """Sum each user's profiles by tag. The result equals the profile of all their ratings combined."""
    exploded_df = partition_by(profiles, key).select(
        "*", posexplode_outer("tastes").alias("slot", "genre", "taste")
    )
    return _aggregate_tags_to_profiles(
        exploded_df.selectExpr("*", "taste.n AS tag_n", "taste.total AS tag_total"), key
    )


def negate_profiles(profiles: DataFrame) -> DataFrame:
    """Negate all counts and totals, so that merging the result retracts the original profiles."""
    negated_map = transform_values(
        "tastes",
        lambda _, stats: struct((-stats.n).alias("n"), (-stats.total).alias("total")),
    )
    return negate_stats(profiles).withColumn("tastes", negated_map)


def net_profiles(profiles: DataFrame, key: str = "user_id") -> DataFrame:
    """Merge positive and negative profiles, dropping the tags and users that net to zero."""
    nonzero_map = map_filter(
        "tastes", lambda _, stats: (stats.n != 0) | (stats.total != 0)
    )
    return (
        merge_profiles(profiles, key)
        .withColumn("tastes", nonzero_map)
        .filter("n != 0 OR total != 0 OR size(tastes) > 0")
    )


def _aggregate_tags_to_profiles(exploded_df: DataFrame, key: str) -> DataFrame:
    # To avoid double counting, a row adds to the user's overall stats only under its first tag (null if it has none).
    sum_exprs = ["sum(tag_n) AS n", "sum(tag_total) AS total"]
    sum_exprs += [
        f"sum(IF(slot > 0, 0, {name})) AS own_{name}" for name in ("n", "total")
    ]
    return (
        exploded_df.groupBy(key, "genre")
        .agg(*map(expr, sum_exprs))
        .groupBy(key)
        .agg(
            F.sum("own_n").alias("n"),
            F.sum("own_total").alias("total"),
            collect_tag_map("n", "total").alias("tastes"),
        )
    )


def collect_tag_map(*value_cols: str) -> Column:
    """Aggregate one row per tag into a map from each non-null `genre` to a struct of `value_cols`."""
    return map_from_entries(
        collect_list(when(isnotnull("genre"), struct("genre", struct(*value_cols))))
    )


def explode_tastes(profiles: DataFrame) -> DataFrame:
    """Explode existing profiles into the same rows that `user_tag_stats` returns."""
    return profiles.select("user_id", explode("tastes").alias("genre", "taste")).select(
        "user_id", "genre", "taste.*"
    )
