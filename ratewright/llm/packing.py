"""Pack documents into fixed-length training sequences, splitting only documents that exceed the sequence length."""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    floor,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
)
from pyspark.sql.types import BooleanType, LongType, StructType

from ratewright.llm.bin_completion import pack_lengths
from ratewright.llm.columns import text_or_empty
from ratewright.llm.tokens import ENCODING_SLICE_BYTES, TokenEncoder
from ratewright.llm.words import lengths_to_offsets, slice_text_batches
from ratewright.operators.salting import TICKET, with_salt_id
from ratewright.sizing import shuffle_partitions
from ratewright.storage.scratch import materialize

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 0
TOKEN_ID_DTYPE = np.dtype("<u4")
CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

CHUNKS_PER_GROUP = 4096
GROUPS_PER_MERGE = 16
CHUNKS_PER_BATCH = 256
STEPS_PER_SEQUENCE = 1_000_000
# Rough estimate, used only to size the groups.
BYTES_PER_TOKEN = 3


def pack_documents(
    docs: DataFrame, encoder: TokenEncoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Run `chunk_documents` and assign each chunk, with its token IDs, to a sequence using `pack_chunks`."""
    return pack_chunks(
        chunk_documents(docs, encoder, capacity),
        _estimate_group_count(docs, capacity),
        capacity,
    )


def build_packing_plan(
    docs: DataFrame, encoder: TokenEncoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Like `pack_documents`, but replace each chunk's token IDs with their CRC-32 to avoid shuffling tokens."""
    chunks = (
        chunk_documents(docs, encoder, capacity)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return pack_chunks(chunks, _estimate_group_count(docs, capacity), capacity)


def chunk_documents(
    docs: DataFrame,
    encoder: TokenEncoder,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append `eos_id` and split it every `capacity` tokens. Returns `CHUNK_SCHEMA` rows.

    `ids` holds little-endian uint32 token IDs. A null or empty text produces one single-token chunk. Null document
    IDs and duplicate rows pass through, other columns are ignored, and empty input returns no chunks.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, ENCODING_SLICE_BYTES):
            encoded = encoder.encode(batch["text"])
            ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], eos_id
            ).astype(TOKEN_ID_DTYPE)
            token_counts = encoded.value_lengths().to_numpy().astype(np.int64) + 1
            n_chunks = -(-token_counts // capacity)
            doc_index = np.repeat(np.arange(len(token_counts)), n_chunks)
            chunk_index = (
                np.arange(len(doc_index)) - lengths_to_offsets(n_chunks)[doc_index]
            )
            lengths = np.minimum(
                token_counts[doc_index] - chunk_index * capacity, capacity
            )
            byte_offsets = pa.py_buffer(
                (lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": chunk_index * capacity,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.binary(),
                        len(doc_index),
                        [None, byte_offsets, pa.py_buffer(ids)],
                    ),
                }
            )

    return docs.select(
        docs["doc_id"].cast("bigint"), text_or_empty().alias("text")
    ).mapInArrow(chunk_batches, CHUNK_SCHEMA)


def pack_chunks(
    chunks: DataFrame,
    n_groups: int,
    capacity: int = SEQUENCE_TOKENS,
    search_steps: int = STEPS_PER_SEQUENCE,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence, replacing any such existing columns.

    `chunks` must have a `length` between 1 and `capacity`; other columns pass through. One shuffle hash-partitions
    the chunks into `n_groups`, so each group has the length distribution of the whole corpus, even with skewed
    sources or IDs. Each group is packed by bin completion, with `search_steps` allowed per sequence it could save.

    The least filled sequences of every `GROUPS_PER_MERGE` groups are then merged into a new group and repacked,
    until one group remains. Repacking never adds a sequence. All passes except the last run eagerly and are written
    to scratch storage, which the result reads from. Ties in length are broken by the other columns, so task
    retries produce the same placement.
    """
    original_columns = chunks.drop("sequence_id", "offset").columns
    # Rename the other columns by position so that names cannot collide or be parsed as nested field paths.
    chunks = chunks.drop("sequence_id", "offset").toDF(
        *[c if c == "length" else f"c{i}" for i, c in enumerate(original_columns)]
    )
    schema = (
        StructType(list(chunks.schema.toNullable()))
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    schema.add("is_open", BooleanType())
    input_columns = chunks.columns

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        # Input order is nondeterministic, so sort to get the same placement on task retries.
        order = pc.sort_indices(
            group,
            [
                (f.name, "ascending")
                for f in group.schema
                if not pa.types.is_nested(f.type)
            ],
        )
        sorted_rows = order.to_numpy().tolist()
        lengths = group["length"].to_numpy().tolist()
        packed = _pack_rows(sorted_rows, lengths, capacity, search_steps)
        if "sequence_id" in group.column_names:
            sequences = _choose_better_packing(
                packed, sorted_rows, group["sequence_id"].to_pylist()
            )
        else:
            sequences = {
                i * n_groups + key[0].as_py(): rows for i, rows in enumerate(packed)
            }
        open_ids = _select_least_filled(sequences, lengths, capacity)
        placements = [
            (row, sequence_id, offset, sequence_id in open_ids)
            for sequence_id, rows in sequences.items()
            for row, offset in zip(
                rows,
                accumulate((lengths[row] for row in rows), initial=0),
                strict=False,
            )
        ]
        rows, sequence_ids, offsets, is_open = np.array(placements, np.int64).T
        result = pa.table(
            [
                *group.select(input_columns).take(rows).columns,
                sequence_ids,
                offsets,
                is_open > 0,
            ],
            schema.names,
        )
        return pa.Table.from_batches(result.to_batches(CHUNKS_PER_BATCH))

    def pack_groups(df: DataFrame, group_count: int) -> DataFrame:
        partitioned = df.repartitionById(
            min(group_count, shuffle_partitions(df.sparkSession)), "group_id"
        )
        return partitioned.groupBy("group_id").applyInArrow(pack_group, schema)

    hashed = (
        with_salt_id(chunks)
        .withColumn("group_id", pmod(TICKET, lit(n_groups)))
        .drop(TICKET)
    )
    current = pack_groups(hashed, n_groups)
    closed_dfs = []
    merge_factor = 1
    while merge_factor < n_groups:
        merge_factor *= GROUPS_PER_MERGE
        stored = materialize(current)
        closed_dfs.append(stored.filter(~col("is_open")))
        # A sequence ID encodes the group in which the sequence was created.
        group_id = (col("sequence_id") % n_groups / merge_factor).cast("int")
        current = pack_groups(
            stored.filter("is_open").withColumn("group_id", group_id),
            math.ceil(n_groups / merge_factor),
        )
    return (
        reduce(DataFrame.unionByName, closed_dfs, current)
        .drop("is_open")
        .toDF(*original_columns, "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks, which must include `ids`, to one row per sequence: sequence_id, doc_ids, lengths, ids."""
    parts = col("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
                "parts"
            )
        )
        .select(
            "sequence_id",
            parts["doc_id"].alias("doc_ids"),
            parts["length"].alias("lengths"),
            aggregate(parts["ids"], lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def _pack_rows(
    rows: list[int], lengths: list[int], capacity: int, search_steps: int
) -> list[list[int]]:
    """Bin-pack rows by length and return the row indices of each sequence."""
    rows_by_length = defaultdict(list)
    for row in rows:
        rows_by_length[lengths[row]].append(row)
    bins = pack_lengths(lengths, capacity, search_steps)
    return [
        [rows_by_length[length].pop() for length in bin_lengths] for bin_lengths in bins
    ]


def _choose_better_packing(
    packed: list[list[int]], rows: list[int], sequence_ids: list[int]
) -> dict[int, list[int]]:
    """Return `packed` keyed by the existing sequence IDs, or the previous packing if it has fewer sequences."""
    previous = defaultdict(list)
    for row in rows:
        previous[sequence_ids[row]].append(row)
    return (
        previous
        if len(previous) < len(packed)
        else dict(zip(sorted(previous), packed, strict=False))
    )


def _select_least_filled(
    sequences: dict[int, list[int]], lengths: list[int], capacity: int
) -> set[int]:
    """Select the IDs of the least filled sequences until their chunks reach this group's quota in a merged group."""
    token_counts = sorted(
        (sum(lengths[row] for row in rows), sequence_id)
        for sequence_id, rows in sequences.items()
    )
    selected_ids, n_chunks = set(), 0
    for n_tokens, sequence_id in token_counts:
        if n_tokens == capacity or n_chunks >= CHUNKS_PER_GROUP / GROUPS_PER_MERGE:
            break
        selected_ids.add(sequence_id)
        n_chunks += len(sequences[sequence_id])
    return selected_ids


def _estimate_group_count(docs: DataFrame, capacity: int) -> int:
    estimated_chunks = F.sum(
        1 + floor(octet_length(text_or_empty()) / (BYTES_PER_TOKEN * capacity))
    )
    return math.ceil((docs.agg(estimated_chunks).first()[0] or 1) / CHUNKS_PER_GROUP)
