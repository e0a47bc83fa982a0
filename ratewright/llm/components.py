"""Distributed connected components for graphs of any size.

Every edge points from a node to a parent with a smaller id. Each iteration hooks a node's parents to the smallest of
them and applies pointer jumping, moving each edge to the grandparent (Liu and Tarjan, SOSA 2019). Each task then
contracts its local edges into stars. All joins are salted, so no single task has to collect a large component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, greatest, least

from ratewright.operators.lookup import lookup_all
from ratewright.storage.scratch import materialize, release, scratch_scope

LINKS = "node bigint, parent bigint"
MAX_LINKS_IN_MEMORY = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, parent) for every non-root node, where the parent is the root: the component's smallest node.

    The first two columns of `edges` must hold the non-null endpoints of each edge, in either order.
    """
    id_cols = edges.columns[:2]
    edges = edges.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("parent")
    ).filter("node != parent")
    with scratch_scope() as keep:
        forest = materialize(edges)
        while not _is_star_forest(forest):
            previous_forest, forest = forest, materialize(
                _hook_and_jump(forest).mapInArrow(contract, LINKS)
            )
            release(previous_forest)
        return keep(forest).distinct()


def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract batches of `LINKS` into stars with the same connectivity, buffering a bounded number of edges."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= MAX_LINKS_IN_MEMORY:
            yield _build_star_forest(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _build_star_forest(buffer)


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return `labels` updated with the edges `left`-`right`. `labels[i]` is the smallest node in node i's component."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _hook_and_jump(forest: DataFrame) -> DataFrame:
    min_parents = forest.groupBy("node").agg(F.min("parent"))
    lookups = [
        (min_parents.toDF("node", "lowest"), "node"),
        (min_parents.toDF("parent", "grandparent"), "parent"),
    ]
    return lookup_all(forest, lookups).selectExpr(
        "IF(parent = lowest, node, lowest) AS node",
        "coalesce(grandparent, parent) AS parent",
    )


def _build_star_forest(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[column].to_numpy() for column in ("node", "parent") for batch in batches]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    parents = nodes[merge_labels(np.arange(len(nodes)), *np.split(node_indices, 2))]
    return pa.record_batch({"node": nodes, "parent": parents}).filter(parents != nodes)


def _is_star_forest(forest: DataFrame) -> bool:
    """Check that no node has two distinct parents. Each parent counts as its own parent, so it must be a root."""
    edges = forest.select(explode(array("node", "parent")).alias("node"), "parent")
    return (
        edges.groupBy("node")
        .agg((F.min("parent") < F.max("parent")).alias("torn"))
        .filter("torn")
        .count()
        == 0
    )
