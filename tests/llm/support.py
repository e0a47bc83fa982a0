"""Synthetic corpus generators and reference implementations shared across tests."""

import random
import re
import string

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ratewright.sizing import create_local_df

DOCS_SCHEMA = "doc_id bigint, text string"
# Disable auto-broadcast so joins use the same strategy as they would on large data.
NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_docs_df(spark: SparkSession, rows, *extra_cols: str) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, adding constant `extra_cols` to test column name collisions."""
    schema = ", ".join([DOCS_SCHEMA, *[f"`{name}` string" for name in extra_cols]])
    return create_local_df(
        spark, [(*row, *["extra"] * len(extra_cols)) for row in rows], schema
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words of six to nine letters, long enough that duplicates are unlikely."""
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(6, 9)))
        for _ in range(count)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    """Return a copy of `words` with `n_edits` randomly chosen words replaced by new ones."""
    edited = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        edited[index] = random_words(rng, 1)[0]
    return edited


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_find_runs(words: list[str], min_words: int) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every repeated run, using brute force over periods in ascending order."""
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        match_mask = (ids[period:] == ids[:-period]).tobytes() + b"\0"
        start = 0
        while (
            start := match_mask.find(b"\1" * max(period, min_words - period), start)
        ) >= 0:
            end = match_mask.index(b"\0", start)
            periods.setdefault((start, end - start + period), period)
            start = end
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def reference_collapse_runs(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """Drop the words after the first period of each run and join the rest with spaces."""
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(
        word for index, word in enumerate(words) if index not in dropped_indices
    )
