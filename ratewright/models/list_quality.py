"""Evaluate top-k recommendations with ranking metrics, against the movies that users like in the test set."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    least,
    lit,
    log2,
    sequence,
)

from ratewright.concurrency import run_concurrently
from ratewright.models.recommend import MIN_CANDIDATE_RATINGS, TOP_K, recommend
from ratewright.operators.lookup import lookup
from ratewright.operators.ranking import with_row_number
from ratewright.operators.repeats import null_safe_anti_join
from ratewright.operators.reshape import union_labelled
from ratewright.operators.tallies import count_by, rated
from ratewright.storage.scratch import materialize, scratch_scope

MIN_LIKED_STARS = 4


def most_popular_unrated(
    ratings: DataFrame,
    users: DataFrame,
    k: int = TOP_K,
    min_ratings: int = MIN_CANDIDATE_RATINGS,
) -> DataFrame:
    """Return the `k` most rated movies that each of `users` has not rated, as `user_id`, `place` and `movie_id`.

    Avoids a cross join of users and movies: a user's j-th recommendation has popularity rank j, plus one for each
    movie they have rated that has fewer than j unrated movies ranked above it.
    """
    counts = count_by(rated(ratings), "movie_id").filter(col("n") >= min_ratings)
    popularity_ranks = materialize(
        with_row_number(counts, [desc("n"), "movie_id"], name="rank").drop("n")
    )
    user_ratings = lookup(rated(ratings), users, "user_id", "left_semi")
    seen_ranks = (
        lookup(user_ratings, popularity_ranks, "movie_id", "inner", like=ratings)
        .select("user_id", "rank")
        .distinct()
    )
    unrated_before = col("rank") - col("place")
    rank_offsets = (
        with_row_number(seen_ranks, ["rank"], within=["user_id"])
        .filter(unrated_before < k)
        .groupBy("user_id")
        .agg(
            array(*[count_if(unrated_before <= index) for index in range(k)]).alias(
                "skipped"
            )
        )
    )
    recommended_ranks = (
        users.join(materialize(rank_offsets), "user_id", "left")
        .withColumn("place", explode(sequence(lit(1), lit(k))))
        .selectExpr(
            "user_id", "place", "place + coalesce(skipped[place - 1], 0) AS rank"
        )
    )
    return lookup(recommended_ranks, popularity_ranks, "rank", "inner").drop("rank")


def compute_ranking_metrics(
    recommendations: DataFrame, liked: DataFrame, users: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return one row of hits, distinct movies, and mean precision, recall and NDCG over `users` (user_id, n_liked)."""
    ideal_dcg = lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    hits = (
        recommendations.join(liked, ["user_id", "movie_id"])
        .groupBy("user_id")
        .agg(count("*").alias("hits"), F.sum(1 / log2(col("place") + 1)).alias("gain"))
    )
    metrics = (
        users.join(hits, "user_id", "left")
        .fillna(0)
        .agg(
            count("*").alias("n_users"),
            coalesce(F.sum("hits"), lit(0)).alias("n_hits"),
            avg(col("hits") / k).alias(f"precision_at_{k}"),
            avg(col("hits") / col("n_liked")).alias(f"recall_at_{k}"),
            avg(col("gain") / ideal_dcg[least("n_liked", lit(k)) - 1]).alias(
                f"ndcg_at_{k}"
            ),
        )
    )
    n_movies = (
        recommendations.agg(count_distinct("movie_id")).scalar().alias("n_movies")
    )
    return metrics.select(*metrics.columns[:2], n_movies, *metrics.columns[2:])


def compare_recommenders(
    ratings: DataFrame, movies: DataFrame, test: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Run `compute_ranking_metrics` for each `method`: the `final` model and the `popular` baseline.

    A movie counts as liked if the user rates it at least `MIN_LIKED_STARS` in `test` and has not rated it before.
    Only users with training ratings and at least one liked movie are evaluated.
    """
    with scratch_scope() as keep:
        highly_rated = (
            test.filter(col("rating") >= MIN_LIKED_STARS)
            .select("user_id", "movie_id")
            .distinct()
        )
        liked = materialize(
            null_safe_anti_join(materialize(highly_rated), rated(ratings))
        )
        training_users = rated(ratings).select("user_id").distinct()
        users = materialize(
            count_by(liked, "user_id")
            .toDF("user_id", "n_liked")
            .join(training_users, "user_id")
        )
        final_recs, popular_recs = run_concurrently(
            ratings.sparkSession,
            lambda: materialize(recommend(ratings, movies, k, users=users)),
            lambda: materialize(most_popular_unrated(ratings, users, k)),
        )
        metrics = {
            "final": compute_ranking_metrics(final_recs, liked, users, k),
            "popular": compute_ranking_metrics(popular_recs, liked, users, k),
        }
        return keep(union_labelled(metrics, "method"))
