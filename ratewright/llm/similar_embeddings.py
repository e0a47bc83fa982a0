"""Find near-duplicate embeddings with collision-counting LSH (QALSH; Huang et al., VLDB 2015).

Unit vectors are projected onto many random directions. A vector collides with a query on a projection if it lies in
a window centred on the query. A pair at the threshold collides on each projection with a known probability, so its
collision count is binomial, and the minimum count for the target recall can be computed. Pairs that reach it are
verified by exact cosine similarity. Before verification, only ids and quantised projections are shuffled.

Candidate pairs come from as many sweeps as the target recall requires. Each sweep sorts the vectors by a separate
projection, and each query scans only its own window. A window still holds a third of all unrelated vectors, so each
sweep is first partitioned into cells (LSH buckets) of bounded expected size by the signs of additional projections.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    element_at,
    exists,
    explode,
    forall,
    isnotnull,
    least,
    lit,
    sequence,
    shiftright,
    size,
    struct,
)

from ratewright.llm.bloom import bloom_filter_join
from ratewright.llm.components import LINKS, connected_components, merge_labels
from ratewright.llm.parcels import split_binary, concat_binary
from ratewright.llm.tiles import TILE_COLUMNS, Tile, cut_into_tiles, map_tiles
from ratewright.llm.words import to_list_array
from ratewright.operators.lookup import lookup, lookup_all
from ratewright.storage.scratch import materialize, scratch_scope

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
WINDOW_SIGMAS = 1.5
COLLISION_CHANCE = math.erf(WINDOW_SIGMAS / math.sqrt(2))
# Number of quantisation steps per half window. Projections are rounded down to a step.
WINDOW_STEPS = 16
POSITION_BITS = 32
QUERIES_PER_STRIP = 48
VECTORS_PER_BLOCK = 2048
VALUES_PER_BLOCK = 2**20

_SPACE = ["label", "dimensions"]
_CELL = [*_SPACE, "sweep", "cell"]
_SUSPECT = ["node", "sweep", *TILE_COLUMNS]


@dataclass(frozen=True)
class CollisionSearch:
    """LSH parameters: the cosine similarity threshold and the false negative rate for pairs exactly at it.

    `miss_rate` is split equally between collision counting and the sweeps, regardless of the vector count per label.
    A cell holds about one to two times `cell_vectors`. Set it to `math.inf` to disable partitioning into cells.
    """

    min_cosine: float = 0.93
    miss_rate: float = 1e-4
    n_projections: int = 64
    cell_vectors: float = 512
    seed: int = 1

    def __post_init__(self) -> None:
        if not (
            0 < self.min_cosine < 1
            and 0 < self.miss_rate < 1
            and 0 < self.n_projections < 256
        ):
            raise ValueError(
                "min_cosine and miss_rate must lie between 0 and 1, n_projections between 0 and 256"
            )

    @property
    def half_window(self) -> float:
        """The maximum projected distance from a query that counts as a collision."""
        return WINDOW_SIGMAS * math.sqrt(2 - 2 * self.min_cosine)

    @cached_property
    def min_collisions(self) -> int:
        """The highest collision count that a pair at the threshold reaches with the target probability."""
        p, n = COLLISION_CHANCE, self.n_projections
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss_rate / 2 for probability in cdf)

    def lines(self, dimensions: int, count: int, purpose: int = 0) -> np.ndarray:
        """Return a Gaussian projection matrix with one direction per column, identical in every task."""
        return np.random.default_rng([self.seed, purpose]).standard_normal(
            (dimensions, count)
        )

    def routing_bits(self, n_vectors: np.ndarray) -> np.ndarray:
        """Return the number of sign bits in a cell id for labels with the given vector counts."""
        return np.floor(np.log2(np.maximum(n_vectors / self.cell_vectors, 1))).astype(
            np.int64
        )

    def marks(self, vectors: np.ndarray) -> np.ndarray:
        """Quantise each projection to a byte. Rounding and wraparound can add collisions but never lose them."""
        return self._positions(vectors, self.n_projections).astype(np.uint8)

    def sweep_keys(self, vectors: np.ndarray, bits: int) -> np.ndarray:
        """Return a sort key per vector and sweep: the cell id, then the projection in the low `POSITION_BITS`."""
        sweep_recall = (
            1 - math.acos(self.min_cosine) / math.pi
        ) ** bits * COLLISION_CHANCE
        sweeps = math.ceil(math.log(self.miss_rate / 2) / math.log1p(-sweep_recall))
        positions = self._positions(vectors, sweeps * (bits + 1), purpose=1).reshape(
            len(vectors), sweeps, bits + 1
        )
        cells = (positions[:, :, 1:] >= 0) @ (1 << np.arange(bits))
        midpoint = 2 ** (POSITION_BITS - 1)
        return (
            (cells << POSITION_BITS)
            + midpoint
            + positions[:, :, 0].clip(-midpoint // 2, midpoint // 2)
        )

    def _positions(
        self, vectors: np.ndarray, count: int, purpose: int = 0
    ) -> np.ndarray:
        projected = _l2_normalise(vectors) @ self.lines(
            vectors.shape[1], count, purpose
        )
        return np.floor(projected * (WINDOW_STEPS / self.half_window)).astype(np.int64)


def embedding_groups(
    embeddings: DataFrame, search: CollisionSearch = CollisionSearch()
) -> DataFrame:
    """Cluster near-duplicate `embeddings` (vec_id, embedding, label) into (vec_id, n_links, component_id, kept).

    Two vectors are linked if they have the same label and dimension and their double-precision cosine similarity
    is at or above the threshold. `n_links` counts a vector's direct neighbours, `component_id` is the smallest id
    in its connected component, and `kept` flags the vector with that id. Rows with a null label, or a vector that
    is null, empty, zero or has a null or non-finite value, have no links. Rows are deduplicated by id, keeping
    the minimum by label and vector. Rows with a null id are dropped, other columns are ignored, and empty input
    returns no rows. Vectors are never truncated.
    """
    with scratch_scope() as keep:
        min_record = F.min(struct("label", "embedding")).alias("least")
        rows = materialize(
            embeddings.filter(isnotnull("vec_id"))
            .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
            .agg(min_record)
            .select("vec_id", "least.*")
        )
        # Spark orders NaN above infinity, so one comparison rules out both.
        is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
        valid = rows.filter(
            isnotnull("label")
            & is_finite
            & exists("embedding", lambda value: value != 0)
        )
        distinct_vectors = materialize(
            valid.groupBy("label", "embedding").agg(
                F.min("vec_id").alias("node"), F.count("*").alias("copies")
            )
        )

        partial_links = materialize(_link_in_tiles(distinct_vectors, search))
        degrees = partial_links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        components = connected_components(partial_links)

        exact_duplicates = materialize(distinct_vectors.filter("copies > 1"))
        nodes = materialize(
            lookup(rows, exact_duplicates, ["label", "embedding"]).select(
                "vec_id", coalesce("node", "vec_id").alias("node"), "copies"
            )
        )
        component_id = coalesce("parent", "node")
        return keep(
            lookup_all(nodes, [(degrees, "node"), (components, "node")]).select(
                "vec_id",
                (coalesce("n_links", lit(0)) + coalesce("copies", lit(1)) - 1).alias(
                    "n_links"
                ),
                component_id.alias("component_id"),
                (col("vec_id") == component_id).alias("kept"),
            )
        )


def _link_in_tiles(distinct_vectors: DataFrame, search: CollisionSearch) -> DataFrame:
    """Return (node, parent, n_links) per tile and linked vector, with its component's smallest node as the parent.

    Links and components are local to the tile. Each tile is processed twice: first with the projections of all
    rows to find candidates, then with the candidates' full vectors to verify them.
    """
    projected = materialize(_add_projections(distinct_vectors, search))
    sweeps = explode(sequence(lit(1), size("keys")))
    exploded = _with_sweep_keys(
        projected.drop("embedding", "copies").withColumn("sweep", sweeps)
    )
    block_size = least(
        lit(VECTORS_PER_BLOCK), ceil(VALUES_PER_BLOCK / col("dimensions"))
    )
    oversized = materialize(
        exploded.groupBy(_CELL)
        .agg((F.count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    tiled = cut_into_tiles(lookup(exploded, oversized, _CELL), "node", col("blocks"))

    candidate_schema = tiled.select(_SUSPECT).schema.toNullable().toDDL()
    candidates = materialize(
        map_tiles(
            tiled, _CELL, "key", partial(_prefilter_tile, search), candidate_schema
        )
    )
    with_vectors = _with_sweep_keys(bloom_filter_join(projected, candidates, "node"))
    return map_tiles(
        with_vectors,
        _CELL,
        "key",
        partial(_link_tile, search),
        f"{LINKS}, n_links bigint",
    )


def _add_projections(distinct_vectors: DataFrame, search: CollisionSearch) -> DataFrame:
    """Add the `dimensions`, `marks` (quantised projections) and `keys` (one sort key per sweep) columns."""

    def append_projections(
        batch: pa.RecordBatch, dimensions: int, bits: int
    ) -> pa.RecordBatch:
        vectors = batch["embedding"].flatten().to_numpy().reshape(-1, dimensions)
        offsets = np.arange(len(batch) + 1)
        signatures = search.marks(vectors)
        keys = search.sweep_keys(vectors, bits)
        batch = batch.append_column(
            "marks", split_binary(signatures.ravel(), offsets * signatures.shape[1])
        )
        return batch.append_column(
            "keys", to_list_array(offsets * keys.shape[1], keys.ravel())
        )

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_keys = np.column_stack(
                [batch["dimensions"], search.routing_bits(batch["count"].to_numpy())]
            )
            for group_key in np.unique(group_keys, axis=0).tolist():
                group = batch.filter((group_keys == group_key).all(axis=1))
                for start in range(0, len(group), VECTORS_PER_BLOCK):
                    yield append_projections(
                        group.slice(start, VECTORS_PER_BLOCK), *group_key
                    )

    vectors = distinct_vectors.withColumn("dimensions", size("embedding"))
    with_counts = lookup(vectors, materialize(vectors.groupBy(_SPACE).count()), _SPACE)
    schema = (
        f"{with_counts.schema.toNullable().toDDL()}, marks binary, keys array<bigint>"
    )
    return with_counts.mapInArrow(project_batches, schema).drop("count")


def _with_sweep_keys(df: DataFrame) -> DataFrame:
    """Add the `key` and `cell` for each row's 1-based `sweep`, and truncate `keys` to the previous sweeps."""
    key = element_at("keys", col("sweep"))
    previous_keys = F.slice("keys", 1, col("sweep") - 1)
    return df.withColumns(
        {"key": key, "cell": shiftright(key, POSITION_BITS), "keys": previous_keys}
    )


def _prefilter_tile(search: CollisionSearch, tile: Tile) -> pa.Table:
    """Return the rows that belong to a candidate pair and so need their full vectors for verification."""
    is_candidate = np.zeros(tile.rows.num_rows, bool)
    for left, right, pair_mask in _iter_candidate_pairs(search, tile):
        is_candidate[left[pair_mask.any(axis=1)]] = is_candidate[
            right[pair_mask.any(axis=0)]
        ] = True
    return tile.rows.select(_SUSPECT).filter(is_candidate)


def _link_tile(search: CollisionSearch, tile: Tile) -> pa.Table:
    vectors = _l2_normalise(tile.matrix("embedding"))
    nodes = tile.rows["node"].to_numpy()
    copies = tile.rows["copies"].to_numpy()
    labels = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for left, right, pair_mask in _iter_candidate_pairs(search, tile):
        linked = pair_mask & (vectors[left] @ vectors[right].T >= search.min_cosine)
        n_links[left] += linked @ copies[right]
        n_links[right] += copies[left] @ linked
        left_indices, right_indices = np.nonzero(linked)
        labels = merge_labels(labels, left[left_indices], right[right_indices])
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, labels, nodes)
    return pa.table(
        {"node": nodes, "parent": min_nodes[labels], "n_links": n_links}
    ).filter(n_links > 0)


def _iter_candidate_pairs(
    search: CollisionSearch, tile: Tile
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, target indices and a mask of the pairs that reach `min_collisions`, one strip at a time.

    A pair that shares a window in several sweeps is emitted only in the first.
    """
    keys = tile.rows["key"].to_numpy()
    previous_sweeps = tile.matrix("keys").T
    min_collisions = search.min_collisions
    signatures = concat_binary(tile.rows["marks"])[0].reshape(len(keys), -1).T.copy()
    indices = np.arange(len(keys))
    for queries, targets in _iter_windows(tile, keys):
        # Unsigned subtraction wraps values below the window past its upper bound, so one comparison suffices.
        offsets = signatures[:, None, targets] - (
            signatures[:, queries, None] - np.uint8(WINDOW_STEPS)
        )
        collisions = (
            (offsets <= 2 * WINDOW_STEPS).view(np.uint8).sum(axis=0, dtype=np.uint8)
        )
        pair_mask = (collisions >= min_collisions) & (
            indices[queries, None] < indices[targets]
        )
        if pair_mask.any():
            rows = pair_mask.any(axis=1)
            columns = pair_mask.any(axis=0)
            left = indices[queries][rows]
            right = indices[targets][columns]
            pair_mask = pair_mask[np.ix_(rows, columns)] & (
                np.abs(keys[left, None] - keys[right]) <= WINDOW_STEPS
            )
            for previous_keys in previous_sweeps:
                pair_mask &= (
                    np.abs(previous_keys[left, None] - previous_keys[right])
                    > WINDOW_STEPS
                )
            yield left, right, pair_mask


def _iter_windows(tile: Tile, keys: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Yield slices of queries in key order with the targets in their windows, skipping pairs of earlier slices."""
    for start in range(0, tile.n_first, QUERIES_PER_STRIP):
        stop = min(start + QUERIES_PER_STRIP, tile.n_first)
        bounds = keys[start] - WINDOW_STEPS, keys[stop - 1] + WINDOW_STEPS + 1
        low, high = tile.targets.start + np.searchsorted(keys[tile.targets], bounds)
        yield slice(start, stop), slice(max(low, start + 1), high)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Normalise rows to unit length in double precision. Scaling first avoids overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
