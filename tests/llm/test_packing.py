import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm import bin_completion
from ratewright.llm.bin_completion import (
    best_fit_decreasing,
    min_bins_lower_bound,
    pack_lengths,
)
from ratewright.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    build_packing_plan,
)
from ratewright.llm.queries import packed_sequences
from ratewright.sizing import create_local_df
from tests.llm.support import make_docs_df


def optimal_bin_count(lengths, capacity):
    """Return the minimum number of bins, using dynamic programming over subsets to cover every ordering."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(lengths)):
        transitions = [
            (*best[subset ^ 1 << k], length)
            for k, length in enumerate(lengths)
            if subset >> k & 1
        ]
        best.append(
            min(
                (n, used + length) if used + length <= capacity else (n + 1, length)
                for n, used, length in transitions
            )
        )
    return best[-1][0]


def encode_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def expected_chunks(rows, tokenize, capacity):
    encoded = [(doc_id, [*tokenize(text), 0]) for doc_id, text in rows]
    return [
        (doc_id, chunk_index, start, ids[start : start + capacity])
        for doc_id, ids in encoded
        for chunk_index, start in enumerate(range(0, len(ids), capacity))
    ]


def validate_and_group_sequences(packed_chunks, capacity):
    """Group chunks by sequence ID, asserting that they are contiguous from offset 0 and fit within `capacity`."""
    sequences = defaultdict(list)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for chunks in sequences.values():
        *offsets, end = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and end <= capacity
    return sequences


@settings(deadline=None, max_examples=400, derandomize=True)
@given(
    st.lists(st.integers(1, 40), max_size=10)
    | st.lists(st.integers(8, 20), min_size=6, max_size=11)
)
def test_search_finds_optimal_packing(lengths):
    bins = pack_lengths(lengths, 40, 1_000_000)
    assert sorted(chain(*bins)) == sorted(lengths) and all(
        sum(contents) <= 40 for contents in bins
    )
    assert (
        min_bins_lower_bound(sorted(lengths), 40)
        <= len(bins)
        == optimal_bin_count(lengths, 40)
    )


def test_search_improves_on_best_fit_and_falls_back_with_zero_budget():
    lengths = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert len(best_fit_decreasing(lengths, 100)) == 110
    assert len(pack_lengths(lengths, 100, 1_000_000)) == 90
    assert pack_lengths(lengths, 100, 0) == best_fit_decreasing(lengths, 100)


def test_lower_bound_allows_at_most_three_items_over_quarter_capacity_per_bin():
    assert min_bins_lower_bound([26] * 300, 100) == 100


def test_search_stops_after_per_bin_budget_without_improvement(monkeypatch):
    searches, search_cls = [], bin_completion._Search
    monkeypatch.setattr(
        bin_completion,
        "_Search",
        lambda *args: searches.append(search_cls(*args)) or searches[0],
    )
    lengths = random.Random(1).choices(range(500, 1100), k=600)
    assert (
        len(pack_lengths(lengths, 2048, 100_000))
        > min_bins_lower_bound(sorted(lengths), 2048) + 5
    )
    assert searches[0]._withheld > 3 * 100_000


def test_search_stops_when_pass_exhausts_budget_without_improvement(monkeypatch):
    breadths = []
    original_run = bin_completion._Search.run
    monkeypatch.setattr(
        bin_completion._Search,
        "run",
        lambda self, breadth: breadths.append(breadth) or original_run(self, breadth),
    )
    lengths = random.Random(1).choices(range(300, 901), k=4096)
    assert (
        len(pack_lengths(lengths, 2048, 1_000_000))
        == len(best_fit_decreasing(lengths, 2048)) - 26
    )
    assert breadths == [1, 2]


def test_rejects_length_exceeding_capacity():
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_lengths([11], 10, 100)


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark, encoder, library_ids):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "the " * 15),
        (4, "the " * 16),
        (5, "very long " * 500),
    ]
    rows += [(6, "one row that comes again and again")] * 60
    docs = make_docs_df(spark, rows, "length", "offset", "sequence_id")
    packed_df = pack_chunks(
        chunk_documents(docs, encoder, capacity=16), n_groups=3, capacity=16
    )
    packed_chunks = packed_df.collect()
    expected = Counter(
        (*key, encode_token_ids(ids))
        for *key, ids in expected_chunks(rows, library_ids, 16)
    )
    assert (
        Counter(
            (chunk.doc_id, chunk.piece, chunk.start, bytes(chunk.ids))
            for chunk in packed_chunks
        )
        == expected
    )
    expected_sequences = {
        sequence_id: b"".join(chunk.ids for chunk in chunks)
        for sequence_id, chunks in validate_and_group_sequences(
            packed_chunks, 16
        ).items()
    }
    assert {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    } == expected_sequences


@pytest.mark.parametrize(
    ("n_groups", "n_pieces", "capacity"),
    [(8, 30_000, 2048), (40, 3000, 256), (40, 50, 2048)],
)
def test_underfilled_sequences_are_repacked_across_groups(
    spark, n_groups, n_pieces, capacity
):
    rng = random.Random(1)
    rows = [(doc_id, rng.randint(1, 19), "a", "b", 3, 4) for doc_id in range(n_pieces)]
    colliding_schema = "group_id string, is_open string, _ticket int, `meta.year` int"
    chunks_df = create_local_df(
        spark, rows, f"doc_id bigint, length bigint, {colliding_schema}"
    )
    packed_chunks = pack_chunks(chunks_df, n_groups, capacity).collect()
    assert sorted(chunk[:-2] for chunk in packed_chunks) == rows
    assert len(validate_and_group_sequences(packed_chunks, capacity)) == math.ceil(
        sum(chunk.length for chunk in packed_chunks) / capacity
    )


def test_empty_input_returns_no_chunks(spark, encoder):
    assert build_packing_plan(make_docs_df(spark, []), encoder).isEmpty()


def test_packed_sequences_reaches_lower_bound_on_sample_data(
    spark, sample_dir, sample_texts, library_ids
):
    packed_chunks = packed_sequences(spark, sample_dir).collect()
    expected = expected_chunks(sample_texts.items(), library_ids, 2048)
    assert sorted(row[:5] for row in packed_chunks) == sorted(
        (*key, len(ids), zlib.crc32(encode_token_ids(ids))) for *key, ids in expected
    )
    assert len(validate_and_group_sequences(packed_chunks, 2048)) == math.ceil(
        sum(row.length for row in packed_chunks) / 2048
    )
