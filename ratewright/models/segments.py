"""Cluster active users by their tag preferences, using k-means on sparse vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    map_from_arrays,
    sqrt,
    when,
)

from ratewright.models.effects import totals_to_effects, compute_pooled_mean
from ratewright.models.sparse import index_features, sparse_vector
from ratewright.operators.cohorts import DEFAULT_RULES, CohortRules
from ratewright.operators.lookup import lookup
from ratewright.operators.profiles import user_tag_stats
from ratewright.operators.salting import Salting
from ratewright.operators.tallies import count_by, rated, aggregate_ratings
from ratewright.storage.scratch import materialize, scratch_scope

SEGMENTS = 8
# Initial k-means iteration limit. It doubles on each refit until enough user assignments have converged.
INITIAL_ITERATIONS = 30
MIN_CONVERGED_SHARE = 0.95
# Distances within this tolerance are treated as equal.
DISTANCE_TOLERANCE = 1e-9


def taste_vector_entries(
    ratings: DataFrame, movies: DataFrame, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Return active users' tag effects as sparse vector entries: `user_id`, `n`, `axis` and `value`.

    Only tags rated by active users get a feature index (`axis`). A user with no tag effects gets one row with
    a null `axis`.
    """
    user_stats = materialize(aggregate_ratings(ratings, "user_id"))
    active_users = user_stats.filter(rules.is_active()).select("user_id", "n")
    active_ratings = lookup(rated(ratings), active_users, "user_id", "left_semi")
    tag_stats = user_tag_stats(
        active_ratings, movies, hot=Salting.of_counts(user_stats, ["user_id"])
    )
    effects = materialize(totals_to_effects(tag_stats, compute_pooled_mean(user_stats)))
    entries = lookup(effects, index_features(effects, "genre"), "genre").selectExpr(
        "user_id", "axis", "effect AS value"
    )
    return active_users.join(entries, "user_id", "left")


def segment_users(
    ratings: DataFrame, movies: DataFrame, n_segments: int = SEGMENTS, seed: int = 1
) -> DataFrame:
    """Return each active user's `segment` and the `distance` from their vector to its centroid.

    At least `MIN_CONVERGED_SHARE` of the users are assigned to their nearest centroid.
    """
    with scratch_scope() as retain:
        entries = materialize(taste_vector_entries(ratings, movies))
        n_entries, max_index = entries.agg(count("*"), F.max("axis")).first()
        if not n_entries or max_index is None:
            return retain(
                entries.select(
                    "user_id", "n", lit(0).alias("segment"), lit(0.0).alias("distance")
                )
            )
        vectors = materialize(
            entries.groupBy("user_id").agg(
                sparse_vector(max_index + 1).alias("features")
            )
        )

        max_iter = INITIAL_ITERATIONS
        while True:
            # The default block solver fails when there are fewer distinct vectors than segments.
            kmeans = KMeans(
                predictionCol="segment",
                k=n_segments,
                seed=seed,
                maxIter=max_iter,
                tol=0,
                solver="row",
            )
            model = kmeans.fit(vectors)
            distances = materialize(
                _compute_centroid_distances(
                    entries, materialize(model.transform(vectors).drop("features"))
                )
            )
            converged = (col("distance") <= col("nearest") + DISTANCE_TOLERANCE).cast(
                "int"
            )
            if (
                model.summary.numIter < max_iter
                or distances.agg(avg(converged)).first()[0] >= MIN_CONVERGED_SHARE
            ):
                return retain(distances).drop("nearest")
            max_iter *= 2


def _compute_centroid_distances(
    entries: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Compute each user's distance to their assigned centroid (`distance`) and to the closest one (`nearest`).

    The model's centroids lag one iteration behind the assignments, so they are recomputed, with one row per feature.
    """
    sizes = dict(count_by(assignments, "segment").collect())
    assigned_entries = entries.join(assignments, "user_id")
    means = [
        expr(f"sum(value) FILTER (WHERE segment = {k}) / {size} AS mean{k}")
        for k, size in sizes.items()
    ]
    centroids = materialize(
        assigned_entries.filter("axis IS NOT NULL").groupBy("axis").agg(*means)
    )
    stats = centroids.selectExpr(
        *[f"struct(count(mean{k}), coalesce(sum(pow(mean{k}, 2)), 0))" for k in sizes]
    ).first()

    distances = []
    for k, (n_features, squared_norm) in zip(sizes, stats, strict=True):
        mean = coalesce(f"mean{k}", lit(0.0))
        present_sq_dist = coalesce(F.sum(F.pow(col("value") - mean, 2)), lit(0.0))
        missing_sq_dist = when(
            count(f"mean{k}") < n_features, squared_norm - F.sum(F.pow(mean, 2))
        )
        distances.append(sqrt(present_sq_dist + greatest(missing_sq_dist, lit(0.0))))
    return (
        lookup(assigned_entries, centroids, "axis", like=entries)
        .groupBy("user_id", "n", "segment")
        .agg(map_from_arrays(lit(list(sizes)), array(*distances)).alias("to"))
        .selectExpr(
            "user_id",
            "n",
            "segment",
            "to[segment] AS distance",
            "array_min(map_values(to)) AS nearest",
        )
    )
