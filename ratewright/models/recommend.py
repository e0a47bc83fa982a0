"""Exact top-k recommendations under the final model, without scoring every user against every movie.

A score is the movie's mean plus the average of the user's matching tag effects, or plus 0 if none match. An average
never exceeds its largest term, so a movie can reach a threshold only if its mean alone does, or its mean plus the
user's effect for one of its tags. This bound allows a threshold algorithm (Fagin, Lotem and Naor, 2003):

1. Score every user against a small shortlist. Their k-th best result is their threshold (`bar`).
2. Movies with the same tags get the same taste term, so each tag set is represented by its top movie.
   These go into an inverted index with one key (`shelf`) per tag plus a global key. For each user, scan
   only the entries whose mean is high enough to possibly beat the threshold.
3. If a representative's exact score beats the threshold, scan the rest of its tag set in the same way.

The shortlist size only shifts work between the steps. It never changes the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    dense_rank,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    map_keys,
    map_values,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from ratewright.functions import evaluate_once
from ratewright.functions.genres import tags
from ratewright.functions.stars import MIN_STARS, clip
from ratewright.models.effects import (
    totals_to_user_tag_effects,
    matched_taste_entries,
    mean_taste_effect,
    compute_pooled_mean,
)
from ratewright.models.showcase import (
    POINTS_PER_STAR,
    SHORTLIST_SIZE,
    top_k_from_shortlist,
    select_shortlist,
)
from ratewright.operators.lookup import lookup
from ratewright.operators.profiles import user_profiles
from ratewright.operators.repeats import null_safe_anti_join
from ratewright.operators.salting import Salting
from ratewright.operators.tallies import rated, aggregate_ratings, mean_from_stats
from ratewright.sizing import create_local_df
from ratewright.storage.scratch import materialize, materialize_all

TOP_K = 10
MIN_CANDIDATE_RATINGS = 10
# Bucketing the means turns the range join on "mean above a threshold" into an equi-join.
BUCKETS_PER_STAR = 50

# Tags are never empty, so the empty string is a safe index key for the list of all representatives.
_GLOBAL_INDEX_KEY = ""
# Floating-point error can make an average of equal effects slightly exceed their value.
_SCORE_TOLERANCE = 1e-13


def recommend(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = TOP_K,
    min_ratings: int = MIN_CANDIDATE_RATINGS,
    showcase_size: int = SHORTLIST_SIZE,
    users: DataFrame | None = None,
) -> DataFrame:
    """Recommend each user's top `k` unrated movies, among those with at least `min_ratings` ratings.

    Returns `user_id`, `place`, `movie_id` and `pred`. Movies are ranked by uncapped score, then by movie id.
    If `users` is given, only those users get recommendations; the model is still fitted on all ratings.
    """
    spark = ratings.sparkSession
    ratings = rated(ratings).select("user_id", "movie_id", "rating")
    movie_stats = materialize(aggregate_ratings(ratings, "movie_id"))
    candidates = materialize(
        movie_stats.filter(col("n") >= min_ratings)
        .join(movies, "movie_id", "left")
        .select(
            "movie_id",
            mean_from_stats().alias("mean"),
            sort_array(tags()).alias("tags"),
        )
    )
    shortlist = select_shortlist(candidates, showcase_size)
    if not shortlist:
        return create_local_df(
            spark, [], "user_id bigint, place int, movie_id bigint, pred double"
        )
    shortlist_ids = broadcast(
        create_local_df(
            spark, [(movie.movie_id,) for movie in shortlist], "movie_id bigint"
        )
    )
    remaining_candidates = candidates.join(shortlist_ids, "movie_id", "left_anti")

    user_ratings = (
        ratings if users is None else lookup(ratings, users, "user_id", "left_semi")
    )
    profiles = user_profiles(
        user_ratings, movies, Salting.measure(ratings, ["user_id"])
    )
    user_features = _with_seen_movies(
        totals_to_user_tag_effects(profiles, compute_pooled_mean(movie_stats)),
        user_ratings,
        shortlist_ids,
    )
    initial_top_k, tag_index = materialize_all(
        user_features.select(
            "user_id", "tastes", top_k_from_shortlist(shortlist, k).alias("picks")
        ),
        _index_top_movies(remaining_candidates),
    )
    scored_candidates = materialize(
        _score_above_threshold(
            initial_top_k.withColumn("bar", get("picks", k - 1)),
            tag_index,
            remaining_candidates,
        )
    )
    return _merge(initial_top_k, null_safe_anti_join(scored_candidates, ratings), k)


def _with_seen_movies(
    users: DataFrame, ratings: DataFrame, shortlist_ids: DataFrame
) -> DataFrame:
    """Add `seen`, the shortlisted movies that each user has already rated."""
    seen = (
        ratings.join(shortlist_ids, "movie_id")
        .groupBy("user_id")
        .agg(collect_set("movie_id").alias("seen"))
    )
    return users.join(seen, "user_id", "left")


def _index_top_movies(candidates: DataFrame) -> DataFrame:
    """Build an inverted index of each tag set's top movie, keyed (`shelf`) by each of its tags and the global key."""
    return _top_movie_per_key(candidates, "tags").withColumn(
        "shelf", explode(array_append("tags", _GLOBAL_INDEX_KEY))
    )


def _top_movie_per_key(candidates: DataFrame, key: str) -> DataFrame:
    """Return the highest `mean` per key, and the lowest `movie_id` among the means close enough to tie with it.

    Means that tie after rounding fall into the same cell in at least one of two offset grids.
    """
    grid_cells = [
        floor(col("mean") * (POINTS_PER_STAR / 10) + offset) for offset in (0, 0.5)
    ]
    lowest_ids = [F.min(struct(-cell, "movie_id")).movie_id for cell in grid_cells]
    return candidates.groupBy(key).agg(
        least(*lowest_ids).alias("movie_id"), F.max("mean").alias("mean")
    )


def _score_above_threshold(
    users: DataFrame, tag_index: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the `score` of every candidate that beats a user's threshold (`bar`), once per matching index key."""
    tag_boosts = arrays_zip(
        map_keys("tastes").alias("shelf"), map_values("tastes").effect.alias("boost")
    )
    zero_boost = struct(lit(_GLOBAL_INDEX_KEY).alias("shelf"), lit(0.0).alias("boost"))
    boosts = users.select(
        "user_id",
        "bar",
        "tastes",
        inline(array_append(coalesce(tag_boosts, array()), zero_boost)),
    )
    index_probes = lookup(
        boosts, _top_movie_per_key(tag_index, "shelf"), "shelf", "inner"
    )
    tag_set_probes = (
        _expand_candidates(index_probes, tag_index, "shelf")
        .withColumn("matched", matched_taste_entries())
        .select(
            "user_id",
            "bar",
            "tags",
            "movie_id",
            "mean",
            evaluate_once(mean_taste_effect("matched")).alias("boost"),
        )
    )
    return _expand_candidates(tag_set_probes, candidates, "tags").selectExpr(
        "user_id", "movie_id", "mean + boost AS score"
    )


def _expand_candidates(probes: DataFrame, movies: DataFrame, key: str) -> DataFrame:
    """Expand each probe row from the top movie of its `key` to all that key's movies whose mean + `boost` beats `bar`.

    A null `bar` means the user has fewer than k recommendations so far, so every movie qualifies.
    """
    threshold = col("bar")
    mean = col("mean")
    boost = col("boost")
    margin = _quantize_score(mean + boost + _SCORE_TOLERANCE) - _quantize_score(
        threshold.score
    )
    beats_threshold = (
        threshold.isNull()
        | (margin > 0)
        | ((margin == 0) & (col("movie_id") < threshold.movie_id))
    )
    min_mean = greatest(threshold.score - boost - 2 / POINTS_PER_STAR, lit(MIN_STARS))

    def to_bucket(value: Column) -> Column:
        return floor(value * BUCKETS_PER_STAR)

    bucketed_probes = materialize(probes.filter(beats_threshold)).withColumn(
        "band", explode(sequence(to_bucket(min_mean), to_bucket(mean)))
    )
    bucketed_movies = movies.withColumn("band", to_bucket(mean))
    return lookup(
        bucketed_probes.drop("movie_id", "mean"),
        bucketed_movies,
        [key, "band"],
        "inner",
    ).filter(beats_threshold)


def _merge(users: DataFrame, scored_candidates: DataFrame, k: int) -> DataFrame:
    """Merge each user's initial top k with their best additional candidates. Most users have none and skip the sort."""

    def with_sort_key(recommendation: Column) -> Column:
        return struct(
            (-_quantize_score(recommendation.score)).alias("order"),
            recommendation.alias("pick"),
        )

    top_candidates = (
        scored_candidates.select(
            "user_id", with_sort_key(struct("movie_id", "score")).alias("extra")
        )
        .withColumn(
            "rank", dense_rank().over(Window.partitionBy("user_id").orderBy("extra"))
        )
        .filter(col("rank") <= k)
        .groupBy("user_id")
        .agg(collect_set("extra").alias("extras"))
    )
    merged = F.slice(
        sort_array(concat(transform("picks", with_sort_key), "extras")), 1, k
    ).pick
    top_k = when(isnull("extras"), col("picks")).otherwise(merged)
    return (
        users.join(materialize(top_candidates), "user_id", "left")
        .select("user_id", posexplode(top_k).alias("index", "pick"))
        .select(
            "user_id",
            (col("index") + 1).alias("place"),
            "pick.movie_id",
            clip("pick.score").alias("pred"),
        )
    )


def _quantize_score(score: Column) -> Column:
    return floor(score * POINTS_PER_STAR + 0.5)
