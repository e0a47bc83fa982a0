"""Select a fixed-size shortlist of candidate movies, so that each user can be scored at constant cost."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    arrow_udf,
    concat,
    desc,
    explode,
    lit,
    map_keys,
    map_values,
    row_number,
    when,
)

from ratewright.functions.genres import SEPARATOR

SHORTLIST_SIZE = 512
# Scores are rounded to billionths of a star for comparison, so that floating-point noise cannot break a tie.
POINTS_PER_STAR = 1e9
# Users per scoring block, chosen so that the score matrix fits in the CPU cache.
BLOCK_SIZE = 256


def select_shortlist(candidates: DataFrame, size: int) -> list[Row]:
    """Collect at most `size` rows of `movie_id`, `mean` and `tags`, sorted by movie ID.

    Movies are selected round-robin from the top-rated movies with each tag, with only that tag, and with no tags.
    Single-tag movies receive a user's tag effect undiluted, and untagged movies avoid all negative tag effects.
    """
    # Tags never contain the separator, so the prefix keeps these group keys from colliding with tags.
    single_tag_key = when(
        F.size("tags") <= 1, concat(lit(SEPARATOR), array_join("tags", ""))
    )
    rank_window = Window.partitionBy("list").orderBy(desc("mean"), "movie_id")
    return sorted(
        candidates.withColumn(
            "list", explode(array_compact(array_append("tags", single_tag_key)))
        )
        .withColumn("turn", row_number().over(rank_window))
        .filter(F.col("turn") <= size)
        .groupBy("movie_id", "mean", "tags")
        .agg(F.min("turn").alias("turn"))
        .orderBy("turn", "movie_id")
        .limit(size)
        .collect()
    )


def top_k_from_shortlist(shortlist: list[Row], k: int) -> Column:
    """Return a user's top `k` unseen shortlist movies as `movie_id` and `score`, using their `tastes` and `seen`."""
    ids = np.array([movie.movie_id for movie in shortlist])
    means = np.array([movie.mean for movie in shortlist])
    tag_vocab = sorted({tag for movie in shortlist for tag in movie.tags})
    tag_matrix = np.array(
        [[tag in movie.tags for tag in tag_vocab] for movie in shortlist], dtype=float
    ).T
    n_movies, top_k = len(ids), min(k, len(ids))

    def to_dense(
        lists: pa.Array, columns: pa.Array, values: np.ndarray | float
    ) -> np.ndarray:
        # Items not found in `columns` go to an extra last column, which is then dropped.
        matrix = np.zeros((len(lists), len(columns) + 1))
        rows = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0))
        matrix[rows, pc.index_in(lists.flatten(), columns).fill_null(len(columns))] = (
            values
        )
        return matrix[:, :-1]

    def rank_block(user_tags: pa.Array, effects: pa.Array, seen: pa.Array) -> pa.Array:
        vocab = pa.array(tag_vocab, user_tags.type.value_type)
        totals, counts = (
            to_dense(user_tags, vocab, vals) @ tag_matrix
            for vals in (effects.flatten().to_numpy(), 1.0)
        )
        scores = means + totals / np.maximum(counts, 1)
        # Composite sort key: score descending, then movie ID ascending. Seen movies sort last.
        sort_keys = np.arange(n_movies) - n_movies * np.floor(
            scores * POINTS_PER_STAR + 0.5
        )
        sort_keys[to_dense(seen, pa.array(ids), 1.0) > 0] = np.inf
        top_keys = np.sort(np.partition(sort_keys, top_k - 1)[:, :top_k])
        rows, ranks = np.nonzero(top_keys < np.inf)
        columns = (top_keys[rows, ranks] % n_movies).astype(int)
        top_movies = pa.StructArray.from_arrays(
            [ids[columns], scores[rows, columns]], ["movie_id", "score"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(seen) + 1)).astype(np.int32), top_movies
        )

    @arrow_udf("array<struct<movie_id: bigint, score: double>>")
    def rank_in_blocks(*inputs: pa.Array) -> pa.Array:
        offsets = range(0, max(len(inputs[0]), 1), BLOCK_SIZE)
        return pa.concat_arrays(
            [
                rank_block(*[col.slice(offset, BLOCK_SIZE) for col in inputs])
                for offset in offsets
            ]
        )

    return rank_in_blocks(map_keys("tastes"), map_values("tastes").effect, "seen")
