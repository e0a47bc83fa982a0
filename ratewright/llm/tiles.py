"""Run all-pairs comparisons within groups using tasks of bounded size.

A group larger than one block is hash-partitioned into blocks, and each pair of blocks forms a tile.
Each pair of rows in a group is compared in exactly one tile, and pairs are never materialised as DataFrame rows.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# A row's block, and the two blocks of the tile that this copy of the row belongs to.
TILE_COLUMNS = ["block", "low", "high"]


class Tile(NamedTuple):
    """The rows of one block or a pair of blocks. The first `n_first` rows belong to the first block."""

    rows: pa.Table
    n_first: int
    one_block: bool

    @property
    def targets(self) -> slice:
        """The rows that the first block is compared with."""
        return slice(0 if self.one_block else self.n_first, self.rows.num_rows)

    def strips(self, max_pairs: int) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of the first block, each with a mask of the (row, target) pairs to compare in this tile."""
        targets = np.arange(self.rows.num_rows)[self.targets]
        rows_per_strip = max(1, max_pairs // max(1, len(targets)))
        for start in range(0, self.n_first, rows_per_strip):
            stop = min(start + rows_per_strip, self.n_first)
            yield slice(start, stop), np.arange(start, stop)[:, None] < targets

    def matrix(self, column: str) -> np.ndarray:
        """Convert a column of equal-length arrays to a matrix."""
        return (
            self.rows[column]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(self.rows.num_rows, -1)
        )


def cut_into_tiles(
    rows: DataFrame,
    row_id: str,
    group_blocks: Column,
    settled: Column | None = None,
    settled_blocks: Column | None = None,
) -> DataFrame:
    """Replicate each row once per tile that it belongs to, adding the `TILE_COLUMNS`.

    `group_blocks` is the fractional size of the row's group in blocks; null means at most one block.
    `settled` flags rows that need not be compared with each other, and `settled_blocks` is their share of that size.
    A large, mostly settled group therefore produces only the tiles needed for its few unsettled rows.
    """
    if settled is None:
        settled, settled_blocks = lit(False), lit(0)
    n_settled = when(group_blocks > 1, ceil(settled_blocks)).otherwise(0)
    n_unsettled = greatest(ceil(group_blocks - settled_blocks), lit(1))
    in_settled_block = settled & (n_settled > 0)
    row_hash = xxhash64(row_id)
    return (
        rows.withColumn(
            "block",
            when(in_settled_block, n_unsettled + pmod(row_hash, n_settled)).otherwise(
                pmod(row_hash, n_unsettled)
            ),
        )
        .withColumn(
            "partner",
            explode(
                sequence(
                    lit(0),
                    n_unsettled + when(in_settled_block, 0).otherwise(n_settled) - 1,
                )
            ),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner")
    )


def map_tiles(
    tiled_df: DataFrame,
    group_cols: Sequence[str],
    row_id: str,
    compare: Callable[[Tile], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compare` to every tile of `tiled_df`, which must have the `TILE_COLUMNS`."""

    def compare_tile(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        low, high = key[-2].as_py(), key[-1].as_py()
        table = table.sort_by([("block", "ascending"), (row_id, "ascending")])
        return compare(
            Tile(table, int((table["block"].to_numpy() == low).sum()), low == high)
        )

    return tiled_df.groupBy(*group_cols, "low", "high").applyInArrow(
        compare_tile, schema
    )
