"""Exact substring deduplication across documents, using suffix arrays (Lee et al., ACL 2022).

A suffix array of the whole corpus is many times its size, and comparing all pairs of shards is quadratic.
So the data is sharded by content: `anchors` gives all occurrences of a substring the same partition key (`home`),
and the passages are sorted by that key and split into shards of bounded size. A shard's suffix array and LCP array
resolve every key that is fully contained in it. For its two boundary keys, the shard emits the first occurrences
as a sorted run, in suffix array order, and these runs are merged across shards by binary search. A hot key simply
spans many shards.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from ratewright.llm.anchors import (
    OFFSET_BITS,
    SEED_BYTES,
    Block,
    partition_into_blocks,
    find_shared_passages,
)
from ratewright.llm.arrays import (
    group_start_mask,
    group_minimum,
    interval_mask,
    merge_intervals,
)
from ratewright.llm.parcels import (
    RECORD_BUNDLE_SCHEMA,
    split_binary,
    concat_binary,
    pack_records,
    rebatch_by_bytes,
    unpack_records,
)
from ratewright.llm.suffix_array import RunMerger, build_lcp_array, build_suffix_array
from ratewright.llm.words import splitmix64_mix, lengths_to_offsets, to_list_array
from ratewright.sizing import shuffle_partitions

MIN_REPEAT_BYTES = 50
SHARD_BYTES = 2**19 - 2**16
# A task merges the sorted runs of its own shards locally, and flushes them once this many substrings are buffered.
MAX_HELD_STRINGS = 2**18
MERGE_BUCKETS_PER_BLOCK = 2

_FINDINGS = f"{RECORD_BUNDLE_SCHEMA}, is_run boolean"
_RESULT = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
# A removal mark run-length encodes consecutive duplicate substrings in a block: the first offset and the count.
_MARK = np.dtype([("offset", "<u4"), ("count", "<u4")])


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, whole_characters: bool = False
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs in a document with a smaller `doc_id`.

    Returns one row per row of `docs`: doc_id, the UTF-8 length `n_bytes`, the maximal removed `spans` (start, end)
    and the `kept` bytes. The result is exact, and substrings are matched against the input, not the deduplicated text.
    A removal may split a character. With `whole_characters` such a character is retained, so `kept` is valid UTF-8.

    Null text is treated as empty. Rows with the same id, such as duplicate rows, are not deduplicated against each
    other, and repeats within a single text are retained. A row with a null id is left intact and does not affect other
    rows. Other columns are ignored, and empty input returns no rows. Texts of any length are searched in full, in
    shards of bounded size.
    """
    if min_bytes <= SEED_BYTES:
        raise ValueError(f"min_bytes must exceed {SEED_BYTES}")
    blocks, n_blocks = partition_into_blocks(docs)
    sort_cols = ["home", "doc_id", "place"]

    def merge_bucket(
        key: tuple[pa.Scalar, ...], bundles: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bundles = (batch.drop_columns("is_run") for batch in bundles)
        yield from _merge_runs(bundles, min_bytes) if key[0].as_py() else bundles

    def deduplicate_block(texts: pa.Table, bundles: pa.Table) -> pa.Table:
        return _remove_marked_bytes(
            Block.of(texts),
            unpack_records(bundles, _MARK)[0],
            min_bytes,
            whole_characters,
        )

    marks = (
        find_shared_passages(blocks, n_blocks, min_bytes)
        # Duplicates compress so well that adaptive query execution would coalesce them into just a few tasks.
        .repartitionByRange(
            min(n_blocks, shuffle_partitions(docs.sparkSession)), *sort_cols
        )
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            partial(
                _search_shards,
                length=min_bytes,
                n_buckets=n_blocks * MERGE_BUCKETS_PER_BLOCK,
            ),
            _FINDINGS,
        )
        .groupBy("is_run", "address")
        .applyInArrow(merge_bucket, RECORD_BUNDLE_SCHEMA)
    )
    # Keep all steps in one query plan, so that the three consumers of `blocks` reuse one shuffle of the texts.
    return (
        blocks.groupBy("block")
        .cogroup(marks.groupBy("address"))
        .applyInArrow(deduplicate_block, _RESULT)
    )


def _search_shards(
    passages: Iterator[pa.RecordBatch], length: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield `_FINDINGS` batches: removal marks keyed by block, and sorted runs keyed by cross-task merge bucket."""

    def to_tagged_batches(bundles: pa.Table, is_run: bool) -> list[pa.RecordBatch]:
        return bundles.append_column(
            "is_run", pa.repeat(is_run, bundles.num_rows)
        ).to_batches()

    merger = RunMerger()
    for shard in rebatch_by_bytes(passages, "bytes", SHARD_BYTES):
        duplicate_positions, first_occurrences = _search_shard(shard, length)
        merger.add(first_occurrences)
        if len(merger) >= MAX_HELD_STRINGS:
            yield from to_tagged_batches(
                _hash_partition_run(merger.take_run(), n_buckets), True
            )
        yield from to_tagged_batches(
            _pack_removal_marks(
                np.concatenate([duplicate_positions, merger.take_beaten()])
            ),
            False,
        )
    if len(merger):
        yield from to_tagged_batches(
            _hash_partition_run(merger.take_run(), n_buckets), True
        )
        yield from to_tagged_batches(_pack_removal_marks(merger.take_beaten()), False)


def _search_shard(shard: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of duplicate substrings within the shard, and its sorted run for the cross-shard merge."""
    text, offsets = concat_binary(shard["bytes"])
    partition_keys, doc_ids, positions = (
        shard[name].to_numpy() for name in ("home", "doc_id", "place")
    )
    suffix_array = build_suffix_array(text, length)
    group_ids = np.cumsum(
        build_lcp_array(text, suffix_array, length) < length, dtype=np.int32
    )

    fits_in_passage = interval_mask(offsets[:-1], offsets[1:] - length + 1, len(text))[
        suffix_array
    ]
    starts = suffix_array[fits_in_passage]
    passage_ids = np.repeat(
        np.arange(len(partition_keys), dtype=np.int32), np.diff(offsets)
    )[starts].astype(np.int64)
    doc_ids = doc_ids[passage_ids]
    positions = (positions - offsets[:-1])[passage_ids] + starts
    is_duplicate = doc_ids > group_minimum(
        doc_ids, group_start_mask(group_ids[fits_in_passage])
    )

    unresolved = np.flatnonzero(
        np.isin(partition_keys, partition_keys[[0, -1]])[passage_ids] & ~is_duplicate
    )
    run = np.empty(len(unresolved), _occurrence_dtype(length))
    run["string"] = sliding_window_view(text, length)[starts[unresolved]].view(
        f"S{length}"
    )[:, 0]
    run["doc_id"], run["place"] = doc_ids[unresolved], positions[unresolved]
    return positions[is_duplicate], run


def _occurrence_dtype(length: int) -> np.dtype:
    return np.dtype([("string", f"S{length}"), ("doc_id", "<i8"), ("place", "<i8")])


def _hash_partition_run(run: np.ndarray, n_buckets: int) -> pa.Table:
    """Hash-partition a sorted run by substring. Each partition remains sorted."""
    length = run.dtype["string"].itemsize
    record_bytes = run.view(np.uint8).reshape(len(run), run.itemsize)
    hashes = np.zeros(len(run), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = splitmix64_mix(
            hashes + record_bytes[:, offset : offset + 8].view("<u8")[:, 0]
        )
    return pack_records((hashes % np.uint64(n_buckets)).astype(np.int64), run)


def _merge_runs(
    bundles: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield removal marks for cross-shard duplicates. Only the earliest occurrences so far are kept in memory."""
    merger = RunMerger()
    for batch in bundles:
        occurrences, offsets = unpack_records(batch, _occurrence_dtype(length))
        for start, end in pairwise(offsets):
            merger.add(occurrences[start:end])
        merger.add(merger.take_run())
        yield from _pack_removal_marks(merger.take_beaten()).to_batches()


def _pack_removal_marks(positions: np.ndarray) -> pa.Table:
    positions = np.sort(positions)
    group_starts = np.flatnonzero(
        group_start_mask(positions - np.arange(len(positions)))
    )
    marks = np.empty(len(group_starts), _MARK)
    marks["offset"], marks["count"] = positions[
        group_starts
    ] % 2**OFFSET_BITS, np.diff(group_starts, append=len(positions))
    return pack_records(positions[group_starts] >> OFFSET_BITS, marks)


def _remove_marked_bytes(
    block: Block, marks: np.ndarray, length: int, whole_characters: bool
) -> pa.Table:
    """Remove the marked bytes from a block's documents and return rows in the `_RESULT` schema."""
    mark_offsets = marks["offset"].astype(np.int64)
    # Shift each document's offsets by its index, so that spans are not merged across document boundaries.
    shifted_offsets = (
        mark_offsets + np.searchsorted(block.offsets, mark_offsets, "right") - 1
    )
    starts, ends = merge_intervals(
        shifted_offsets, shifted_offsets + marks["count"] + length - 1
    )
    boundaries = block.offsets + np.arange(len(block.offsets))
    doc_indices = np.searchsorted(boundaries, starts, "right") - 1
    span_list_offsets = np.searchsorted(starts, boundaries)
    if whole_characters:
        # A UTF-8 character has up to three continuation bytes, of the form 10xxxxxx.
        is_continuation = np.append(block.text >> 6 == 0b10, False)
        for _ in range(3):
            starts = starts + is_continuation[starts - doc_indices]
            ends = ends - is_continuation[ends - doc_indices]

    spans = pa.StructArray.from_arrays(
        [starts - boundaries[doc_indices], ends - boundaries[doc_indices]],
        ["start", "end"],
    )
    kept_bytes = block.text[
        ~interval_mask(starts - doc_indices, ends - doc_indices, len(block.text))
    ]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.offsets),
            "spans": to_list_array(span_list_offsets, spans),
            "kept": split_binary(
                kept_bytes,
                block.offsets - lengths_to_offsets(ends - starts)[span_list_offsets],
            ),
        }
    )
