"""Find and co-locate only the passages of a corpus that could share a substring of a given length.

Each substring has an anchor: a content-defined window of just over half its length, so equal substrings have equal
anchors. Adjacent substrings usually select the same anchor (the mod-minimizer of Groot Koerkamp and Pibiri,
WABI 2024). If an anchor occurs in only one document, so do its substrings, and they can be skipped. Every other
anchor is assigned a partition key (the `home` column) derived from one of its positions, and text is shuffled by the
keys of its anchors. All occurrences of a substring therefore get the same key, and duplicated text is shuffled as
long passages rather than once per anchor.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from ratewright.llm.arrays import (
    sliding_uint64,
    group_start_mask,
    interval_mask,
    sort_with_order,
)
from ratewright.llm.columns import text_or_empty
from ratewright.llm.parcels import (
    RECORD_BUNDLE_SCHEMA,
    concat_binary,
    pack_records,
    rebatch_by_bytes,
    unpack_records,
)
from ratewright.llm.words import splitmix64_mix
from ratewright.operators.salting import TICKET, with_salt_id

BLOCK_BYTES = 4 * 2**20
BLOCKS_PER_BUCKET = 4
SIGHTINGS_PER_STEP = 2**21
# Anchors are computed in slices of this size to fit in the CPU cache. This also roughly caps the passage length.
SLICE_BYTES = 2**15
# An anchor starts or ends with the substring's minimizer: the seed (k-mer of this size) with the smallest hash.
SEED_BYTES = 7
ANCHORS_PER_HOME = 64
# A corpus position (`place`) packs the block id into the high bits and the byte offset into this many low bits.
OFFSET_BITS = 32

PASSAGES = "home bigint, doc_id bigint, place bigint, bytes binary"
_SIGHTING = np.dtype([("tag", "<u4"), ("stretch_and_shared", "<u4")])
_HOME = np.dtype([("stretch", "<u4"), ("home", "<i8")])


class Block(NamedTuple):
    """A batch of documents in deterministic order. Document i is `text[offsets[i]:offsets[i + 1]]`."""

    doc_ids: pa.Array
    text: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table) -> "Block":
        """Build a block, sorting the rows so that the result does not depend on input order."""
        docs = docs.sort_by([("doc_id", "ascending"), ("bytes", "ascending")])
        return cls(docs["doc_id"].combine_chunks(), *concat_binary(docs["bytes"]))


class AnchorSpans(NamedTuple):
    """Runs of consecutive substrings with the same anchor: half-open ranges of start offsets, and anchor hashes."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def partition_into_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the documents as (block, doc_id, bytes) and the block count. Salting spreads out identical rows."""
    texts = with_salt_id(
        docs.select(
            col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("bytes")
        )
    )
    total_bytes = texts.agg(F.sum(F.length("bytes") + 16)).first()[0] or 0
    n_blocks = max(
        math.ceil(total_bytes / BLOCK_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    block_id = pmod(xxhash64("doc_id", TICKET), lit(n_blocks))
    return texts.select(block_id.alias("block"), "doc_id", "bytes"), n_blocks


def find_shared_passages(blocks: DataFrame, n_blocks: int, length: int) -> DataFrame:
    """Return `PASSAGES` rows covering, exactly once, each occurrence of a `length`-byte substring shared by documents.

    Anchors are deduplicated per block and per bucket, so each holds an anchor once however often a text is repeated.
    """
    n_buckets = math.ceil(n_blocks / BLOCKS_PER_BUCKET)

    def emit_anchors(key: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        bundles = _emit_block_anchors(Block.of(docs), length, n_buckets)
        return bundles.append_column("sender", pa.repeat(key[0], bundles.num_rows))

    def emit_passages(
        key: tuple[pa.Scalar, ...], docs: pa.Table, parcels: pa.Table
    ) -> pa.Table:
        return _extract_passages(
            Block.of(docs),
            key[0].as_py(),
            unpack_records(parcels, _HOME)[0],
            length,
            n_buckets,
        )

    occurrences = blocks.groupBy("block").applyInArrow(
        emit_anchors, f"{RECORD_BUNDLE_SCHEMA}, sender bigint"
    )
    # Sort so that a retried task assigns the same partition keys.
    sorted_occurrences = occurrences.repartition("address").sortWithinPartitions(
        "address", "sender"
    )
    assignments = sorted_occurrences.groupBy("address").applyInArrow(
        _choose_homes, RECORD_BUNDLE_SCHEMA
    )
    return (
        blocks.groupBy("block")
        .cogroup(assignments.groupBy("address"))
        .applyInArrow(emit_passages, PASSAGES)
    )


def find_anchor_spans(block: Block, length: int) -> AnchorSpans:
    """Return the anchor spans of all `length`-byte substrings that lie within one document with a non-null id."""
    counts = np.maximum(
        np.diff(block.offsets) - length + 1, 0
    ) * block.doc_ids.is_valid().to_numpy(False)
    valid = interval_mask(
        block.offsets[:-1], block.offsets[:-1] + counts, len(block.text)
    )
    words = sliding_uint64(block.text)
    n_substrings = len(block.text) - length + 1
    parts = [
        AnchorSpans(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        )
    ]
    for offset in range(0, n_substrings, SLICE_BYTES):
        starts, ends, anchors = _compute_anchor_spans(
            words[offset:],
            valid[offset : min(offset + SLICE_BYTES, n_substrings)],
            length,
        )
        parts.append(AnchorSpans(starts + offset, ends + offset, anchors))
    return AnchorSpans(*map(np.concatenate, zip(*parts, strict=True)))


def _compute_anchor_spans(
    words: np.ndarray, valid: np.ndarray, length: int
) -> AnchorSpans:
    n_seeds = length - SEED_BYTES + 1
    n_choices = math.ceil(n_seeds / 2)
    anchor_bytes = length - n_choices + 1

    # Store each seed's position in the low 32 bits of its hash, so the sliding-window minimum also gives the argmin.
    seeds = words[: len(valid) + n_seeds - 1] << np.uint64(64 - 8 * SEED_BYTES)
    seeds *= np.uint64(0x9E3779B97F4A7C15)
    positions = np.arange(len(seeds), dtype=np.int32)
    seeds.view("<i4")[::2] = positions
    window_size = 1
    while window_size < n_seeds:
        step = min(window_size, n_seeds - window_size)
        seeds = np.minimum(seeds[:-step], seeds[step:])
        window_size = window_size + step
    min_pos = seeds.astype(np.int32)
    anchor_pos = np.where(
        valid,
        min_pos
        - (min_pos - positions[: len(valid)] >= n_choices) * np.int32(n_choices),
        -1,
    )

    starts = np.flatnonzero(group_start_mask(anchor_pos))
    anchors = np.zeros(len(starts), np.uint64)
    anchor_starts = np.maximum(anchor_pos[starts], 0).astype(np.int64)
    for offset in [*range(0, anchor_bytes - 8, 8), anchor_bytes - 8]:
        anchors = splitmix64_mix(anchors + words[anchor_starts + offset])
    is_span_start = group_start_mask(anchors, valid[starts])
    starts = starts[is_span_start]
    anchors = anchors[is_span_start]
    ends = np.append(starts[1:], len(valid))
    is_valid_span = valid[starts]
    return AnchorSpans(
        starts[is_valid_span], ends[is_valid_span], anchors[is_valid_span]
    )


def _sort_anchors(spans: AnchorSpans, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted anchor keys (bucket and 32-bit tag) and their span indices. A collision only adds a passage."""
    return sort_with_order(
        (spans.anchors % np.uint64(n_buckets << 32)).astype(np.int64)
    )


def _emit_block_anchors(block: Block, length: int, n_buckets: int) -> pa.Table:
    """Emit each distinct anchor to its bucket, with its first span and whether documents in this block share it."""
    spans = find_anchor_spans(block, length)
    keys, order = _sort_anchors(spans, n_buckets)
    is_first = group_start_mask(keys)
    keys = keys[is_first]
    first = order[is_first]
    last = order[np.roll(is_first, -1)]
    span_docs = np.searchsorted(block.offsets, spans.starts, "right")
    occurrences = np.empty(len(keys), _SIGHTING)
    occurrences["tag"], occurrences["stretch_and_shared"] = keys, first << 1 | (
        span_docs[first] != span_docs[last]
    )
    return pack_records(keys >> 32, occurrences)


def _choose_homes(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign a partition key to each shared anchor and emit it to every block that contains the anchor.

    The key identifies a range of spans in the first such block. Input must be sorted by source block (`sender`).
    Only the first occurrence of each anchor is retained between batches.
    """
    first_occurrences = np.empty(0, _SIGHTING)
    first_block_ids = np.empty(0, np.int64)
    for batch in rebatch_by_bytes(
        parcels, "records", SIGHTINGS_PER_STEP * _SIGHTING.itemsize
    ):
        new_occurrences, offsets = unpack_records(batch, _SIGHTING)
        occurrences = np.concatenate([first_occurrences, new_occurrences])
        block_ids = np.concatenate(
            [first_block_ids, np.repeat(batch["sender"].to_numpy(), np.diff(offsets))]
        )
        tags, order = sort_with_order(occurrences["tag"].astype(np.int64))
        is_first = group_start_mask(tags)
        packed = occurrences["stretch_and_shared"][order]
        block_ids = block_ids[order]
        first_occurrences = occurrences.take(order[is_first])
        first_block_ids = block_ids[is_first]

        is_shared = ~(is_first & np.roll(is_first, -1)) | (packed & 1 == 1)
        is_first = is_first[is_shared]
        span_ids = packed[is_shared] >> 1
        block_ids = block_ids[is_shared]
        assignments = np.empty(len(block_ids), _HOME)
        assignments["stretch"] = span_ids
        assignments["home"] = (block_ids << OFFSET_BITS | span_ids // ANCHORS_PER_HOME)[
            is_first
        ][np.cumsum(is_first) - 1]
        yield from pack_records(block_ids, assignments).to_batches()


def _extract_passages(
    block: Block, block_id: int, assignments: np.ndarray, length: int, n_buckets: int
) -> pa.Table:
    """Merge adjacent spans that have the same partition key and extract their text."""
    spans = find_anchor_spans(block, length)
    keys, order = _sort_anchors(spans, n_buckets)
    is_first, partition_keys = group_start_mask(keys), np.full(len(keys), -1)
    partition_keys[assignments["stretch"]] = assignments["home"]
    partition_keys[order] = partition_keys[order[is_first]][np.cumsum(is_first) - 1]

    starts, ends, partition_keys = (
        arr[partition_keys >= 0] for arr in (spans.starts, spans.ends, partition_keys)
    )
    is_first = group_start_mask(partition_keys, starts // SLICE_BYTES) | (
        starts != np.roll(ends, 1)
    )
    starts, ends, text = (
        starts[is_first],
        ends[np.roll(is_first, -1)] + length - 1,
        block.text.tobytes(),
    )
    passages = [
        text[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    return pa.table(
        {
            # Hash the key so that long and short passages are spread evenly across key ranges.
            "home": splitmix64_mix(partition_keys[is_first].view(np.uint64)).view(
                np.int64
            ),
            "doc_id": block.doc_ids.take(
                np.searchsorted(block.offsets, starts, "right") - 1
            ),
            "place": block_id << OFFSET_BITS | starts,
            "bytes": pa.array(passages, pa.binary()),
        }
    )
