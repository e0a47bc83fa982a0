"""Test passage deduplication against a brute-force substring index. All texts are synthetic."""

import os
import random
import re
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm import anchors, repeated_passages
from ratewright.llm.anchors import (
    Block,
    partition_into_blocks,
    find_anchor_spans,
    find_shared_passages,
)
from ratewright.llm.repeated_passages import remove_repeats
from ratewright.llm.suffix_array import RunMerger, build_lcp_array, build_suffix_array
from ratewright.llm.tables import read_corpus_table
from ratewright.storage.scratch import materialize
from tests.llm.support import make_docs_df, replace_random_words, random_words
from tests.support import physical_plan

byte_chunks = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=7).map(bytes)
repetitive_bytes = st.lists(st.tuples(byte_chunks, st.integers(1, 20)), max_size=6).map(
    lambda parts: b"".join(chunk * repeats for chunk, repeats in parts)
)


def reference_remove_passages(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_substring = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - length + 1):
            min_doc_id_by_substring.setdefault(text[start : start + length], doc_id)
    for doc_id, text in texts:
        duplicate_mask = [False] * len(text)
        for start in range(0 if doc_id is None else len(text) - length + 1):
            if min_doc_id_by_substring[text[start : start + length]] < doc_id:
                duplicate_mask[start : start + length] = [True] * length
        duplicate_spans = [
            list(offsets)
            for is_duplicate, offsets in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(text), tuple(
            (offsets[0], offsets[-1] + 1) for offsets in duplicate_spans
        ), retained_bytes


def assert_matches_reference(result, rows, length=50):
    actual = Counter(
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result.collect()
    )
    assert actual == Counter(reference_remove_passages(rows, length))


@pytest.fixture
def tiny_shards(monkeypatch):
    """Lower the size limits so most home blocks span several shards and a task emits several sorted runs."""
    monkeypatch.setattr(anchors, "BLOCK_BYTES", 8000)
    monkeypatch.setattr(anchors, "SLICE_BYTES", 300)
    monkeypatch.setattr(anchors, "SIGHTINGS_PER_STEP", 150)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 700)
    monkeypatch.setattr(repeated_passages, "MAX_HELD_STRINGS", 900)


@settings(max_examples=300, deadline=None)
@given(repetitive_bytes, st.none() | st.integers(1, 30))
def test_suffix_and_lcp_arrays_match_reference(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:][:depth]
    )
    adjacent_suffixes = pairwise(
        [b"", *(text[start:][:depth] for start in suffix_array)]
    )
    assert build_lcp_array(data, suffix_array, depth).tolist() == [
        len(os.path.commonprefix(pair)) for pair in adjacent_suffixes
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(repetitive_bytes, min_size=1, max_size=4), st.sampled_from([8, 9, 21, 50])
)
def test_each_substring_has_one_anchor_shared_by_its_duplicates(texts, length):
    block = Block.of(pa.table({"doc_id": range(len(texts)), "bytes": texts}))
    offset_anchors = [
        (offset, anchor)
        for *bounds, anchor in zip(*find_anchor_spans(block, length), strict=True)
        for offset in range(*bounds)
    ]
    assert [offset for offset, _ in offset_anchors] == [
        offset
        for start, end in pairwise(block.offsets)
        for offset in range(start, end - length + 1)
    ]
    substring_anchors = {
        (block.text[offset : offset + length].tobytes(), anchor)
        for offset, anchor in offset_anchors
    }
    assert len(substring_anchors) == len(dict(substring_anchors))


def test_merge_keeps_min_doc_id_per_substring():
    dtype = np.dtype([("string", "S2"), ("doc_id", "<i8"), ("place", "<i8")])
    merger = RunMerger()
    merger.add(np.array([(b"a\x00", 5, 0), (b"a\x00", 5, 1), (b"\xffa", 1, 2)], dtype))
    merger.add(np.array([(b"\x00a", 9, 3), (b"a\x00", 4, 4), (b"a\x01", 9, 5)], dtype))
    merger.add(np.array([(b"\xffa", 1, 6)], dtype))
    assert sorted(merger.take_run()["place"]) == [2, 3, 4, 5, 6]
    assert sorted(merger.take_beaten()) == [0, 1]


@pytest.mark.parametrize("length", [12, 50])
def test_deduplicates_documents_passages_and_periodic_text_across_shards(
    spark, tiny_shards, length
):
    rng = random.Random(length)
    article = random_words(rng, 60)
    passage = random_words(rng, 9)
    phrase = random_words(rng, 5)
    texts = [article] * 40 + [replace_random_words(rng, article, 3) for _ in range(20)]
    texts += [
        [*random_words(rng, 8), *passage, *random_words(rng, 8)] for _ in range(20)
    ]
    texts += [
        [*rng.choices("xy", k=6), *phrase, *rng.choices("xy", k=6)] for _ in range(40)
    ]
    texts += [["la"] * rng.randrange(10, 400) for _ in range(5)] + [
        random_words(rng, 30) * 2 for _ in range(5)
    ]
    rows = list(
        zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts), strict=True)
    )
    assert_matches_reference(
        remove_repeats(make_docs_df(spark, rows), length), rows, length
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text_a, text_b, text_c = (
        "".join(random_words(random.Random(seed), 20)) for seed in range(3)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, text_a[:49]),
        (4, text_a[:49]),
        (5, text_a[:50]),
        (6, text_a[:50]),
        (7, text_a[:50]),
        (8, text_a),
    ]
    rows += [
        (9, text_b),
        (9, text_b),
        (9, text_b[::-1]),
        (None, text_b),
        (None, text_c),
        (2**63 - 1, text_b + text_b[::-1]),
    ] * 2
    rows += [
        (10, text_c[:30]),
        (11, text_c[30:60]),
        (12, text_c),
        (-(2**63), "é" * 30),
        (13, "é" * 25 + "è"),
    ]
    rows += [(14, "\x00" * 49), (15, "\x00" * 50), (16, "\x00" * 70)]
    docs = make_docs_df(
        spark, rows, "block", "bytes", "address", "_ticket", "kept", "meta.url"
    )
    assert_matches_reference(remove_repeats(docs), rows)


def test_whole_characters_preserves_partially_matched_multibyte_characters(spark):
    text_a, text_b = (
        "".join(random_words(random.Random(seed), 20)) for seed in range(2)
    )
    # The characters before a passage differ only in their first byte, and those after it only in their last.
    rows = [
        (1, f"\U00050001{text_a}\U0001f3ac"),
        (2, f"\U00010001{text_a}\U0001f3ad"),
        (3, f"©{text_b}é"),
        (4, f"é{text_b}è"),
    ]
    docs = make_docs_df(spark, [*rows, (5, f"é{text_b}è"), (6, None)])
    actual = remove_repeats(docs, whole_characters=True).collect()
    assert {row.doc_id: (row.spans, row.kept.decode()) for row in actual} == {
        1: ([], rows[0][1]),
        2: ([(4, 4 + len(text_a))], "\U00010001\U0001f3ad"),
        3: ([], rows[2][1]),
        4: ([(2, 2 + len(text_b))], "éè"),
        5: ([(0, 4 + len(text_b))], ""),
        6: ([], ""),
    }


def test_handles_empty_or_unique_input_and_rejects_invalid_min_bytes(spark):
    assert remove_repeats(make_docs_df(spark, [])).collect() == []
    assert_matches_reference(
        remove_repeats(make_docs_df(spark, [(1, "short")])), [(1, "short")]
    )
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeats(make_docs_df(spark, []), 7)


def test_long_texts_are_searched_without_truncation(spark):
    text = " ".join(random_words(random.Random(0), 150_000))
    docs = make_docs_df(
        spark,
        [(1, text), (2, f"{text[:700_000]}#{text[700_000:]}#"), (3, f"#{text[-50:]}")],
    )
    actual = {
        row.doc_id: (row.spans, row.kept) for row in remove_repeats(docs).collect()
    }
    assert actual[1] == ([], text.encode())
    assert actual[2] == ([(0, 700_000), (700_001, len(text) + 1)], b"##")
    assert actual[3] == ([(1, 51)], b"#")


def test_shared_passages_have_low_overhead_and_exclude_unique_text(spark):
    rng = random.Random(3)
    duplicate_text = " ".join(random_words(rng, 1000))
    rows = list(
        enumerate(
            [duplicate_text] * 10
            + [" ".join(random_words(rng, 1000)) for _ in range(20)]
        )
    )
    passages = find_shared_passages(
        *partition_into_blocks(make_docs_df(spark, rows)), 50
    ).collect()
    assert {row.doc_id for row in passages} == set(range(10))
    assert sum(len(row.bytes) for row in passages) < 1.1 * 10 * len(duplicate_text)


def test_identical_rows_are_distributed_across_blocks(spark, tiny_shards):
    blocks, n_blocks = partition_into_blocks(
        materialize(make_docs_df(spark, [(1, "same " * 40)] * 2000).coalesce(1))
    )
    assert (
        max(row[1] for row in blocks.groupBy("block").count().collect())
        < 3 * 2000 / n_blocks
    )


def test_sample_documents_are_shuffled_once(spark, sample_dir, sample_texts):
    result = remove_repeats(read_corpus_table(spark, sample_dir, "documents"))
    assert_matches_reference(result, sample_texts.items())
    plan = physical_plan(result).partition("Initial Plan")[0]
    assert plan.count("FileScan") == 1
    assert (
        re.search(r"Sort \[address.*", plan.partition("_choose_homes")[2])[0].count(
            "sender"
        )
        == 1
    )
