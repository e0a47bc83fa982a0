"""Test periodic run detection against a reference implementation. All texts are synthetic."""

import random
import tracemalloc
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm import periodic_runs
from ratewright.llm.grammar import re_pair
from ratewright.llm.periodic_runs import collapse_runs, find_runs
from ratewright.llm.words import split_on_whitespace
from tests.llm.support import (
    make_docs_df,
    random_words,
    reference_collapse_runs,
    reference_find_runs,
    reference_split_words,
)
from tests.support import physical_plan

letter_lists = st.lists(st.sampled_from("abc"), max_size=6)
repetitive_word_lists = st.lists(
    st.tuples(letter_lists, st.integers(1, 9)), max_size=6
).map(lambda parts: [word for words, repeats in parts for word in words * repeats])


def fibonacci_words(count):
    previous, current = "a", "ab"
    while len(current) < count:
        previous, current = current, current + previous
    return list(current[:count])


def find_runs_per_text(texts, min_words):
    words = split_on_whitespace(
        pa.array([" ".join(text) for text in texts], pa.string())
    )
    runs = list(zip(*find_runs(words, min_words), strict=True))
    return [
        [
            (start - text_start, end - start, period)
            for start, end, period in runs
            if text_start <= start < text_end
        ]
        for text_start, text_end in zip(words.offsets, words.offsets[1:], strict=False)
    ]


@settings(max_examples=200, deadline=None)
@given(repetitive_word_lists)
def test_grammar_expands_to_input_and_has_no_repeated_pairs(words):
    terminals = [ord(word) - ord("a") for word in words]
    grammar = re_pair(np.array(terminals, np.int64))
    rule_uses = []

    def expand(symbol, start):
        if symbol < grammar.n_terminals:
            return [symbol]
        rule_uses.append((symbol - grammar.n_terminals, start))
        left, right = grammar.pairs[symbol - grammar.n_terminals]
        return expand(left, start) + expand(right, start + grammar.lengths[left])

    assert sum(map(expand, grammar.top, grammar.top_starts), []) == terminals
    assert [start for _, start in sorted(rule_uses)] == grammar.uses.tolist()
    assert (np.diff(grammar.use_offsets) >= 2).all()
    pair_counts = Counter()
    for pair, group in groupby(zip(grammar.top, grammar.top[1:], strict=False)):
        pair_counts[pair] += (len(list(group)) + 1) // 2
    assert max(pair_counts.values(), default=0) <= 1


def test_most_frequent_pair_is_replaced_before_overlapping_pairs():
    grammar = re_pair(np.array([0, 1, 2, 3, 0, 1, 2, 4, 1, 2]))
    assert grammar.pairs.tolist() == [[1, 2], [0, 5]]


@settings(max_examples=300, deadline=None)
@given(st.lists(repetitive_word_lists, max_size=4), st.sampled_from([2, 3, 5, 12]))
def test_runs_match_reference(texts, min_words):
    assert find_runs_per_text(texts, min_words) == [
        reference_find_runs(text, min_words) for text in texts
    ]


@pytest.mark.parametrize(
    "words",
    [
        fibonacci_words(1500),
        [str(i.bit_count() % 2) for i in range(2048)],
        random.Random(0).choices("ab", k=1500),
        (["a"] * 40 + ["b"]) * 30,
        [str(i) for length in range(50) for i in range(length)],
    ],
    ids=["fibonacci", "thue-morse", "coin", "nested", "staircase"],
)
def test_runs_match_reference_on_highly_repetitive_texts(words, monkeypatch):
    monkeypatch.setattr(periodic_runs, "PERIODS_PER_STEP", 500)
    assert find_runs_per_text([words], 12) == [reference_find_runs(words, 12)]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    periodic_text = "go round and round " * 4
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "a " * 11,
        "a " * 12,
        periodic_text,
        periodic_text,
        f"\x0b{periodic_text}\x0cand off \U0001f3a0 " * 2,
    ]
    texts += ["Echo echo " * 3 + "echo " * 5, "x\x1cy\x00 " * 13]
    rows = [(None if i == 5 else i // 2, text) for i, text in enumerate(texts)]
    result = collapse_runs(make_docs_df(spark, rows, "runs", "periodicity", "meta.url"))
    assert result.columns == [
        "doc_id",
        "text",
        "runs",
        "periodicity",
        "meta.url",
        "n_words",
        "collapsed",
    ]
    assert "Exchange" not in physical_plan(result)
    for row, (doc_id, text) in zip(result.collect(), rows, strict=True):
        words = reference_split_words(text)
        runs = reference_find_runs(words, 12)
        assert row == (
            doc_id,
            text,
            runs,
            "extra",
            "extra",
            len(words),
            reference_collapse_runs(words, runs),
        )


def test_handles_empty_input_and_rejects_invalid_min_words(spark):
    assert collapse_runs(make_docs_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="min_words"):
        collapse_runs(make_docs_df(spark, []), 1)


def test_long_text_is_searched_without_truncation(spark):
    prefix = random_words(random.Random(1), 100_000)
    period = random_words(random.Random(2), 70_000)
    text = " ".join(prefix + period * 2 + period[:5] + ["ha"] * 100_000)
    row = collapse_runs(make_docs_df(spark, [(1, text)])).first()
    assert row.runs == [(100_000, 140_005, 70_000), (240_005, 100_000, 1)]
    assert row.collapsed == " ".join(prefix + period + ["ha"])


def test_runs_match_reference_on_sample(spark, sample_texts):
    actual = (
        collapse_runs(make_docs_df(spark, sample_texts.items()))
        .select("doc_id", "runs")
        .collect()
    )
    assert dict(actual) == {
        doc_id: reference_find_runs(reference_split_words(text), 12)
        for doc_id, text in sample_texts.items()
    }
    assert any(runs for _, runs in actual)


def test_keep_layout_preserves_newlines_and_indentation(spark):
    expected = {
        None: "",
        " \n": " \n",
        "No  run\n\there": "No  run\n\there",
        " ".join(["é"] * 40): "é",
        "Title\n\n" + "  go\ton\n" * 9 + "End ": "Title\n\n  go\ton\nEnd ",
        "a " * 12 + "\r\nthen" + "\fb\u00a0c" * 12 + "\n": "a \r\nthen\fb\u00a0c\n",
    }
    docs = make_docs_df(spark, list(enumerate(expected))).coalesce(1)
    assert {
        row.text: row.collapsed
        for row in collapse_runs(docs, keep_layout=True).collect()
    } == expected


@pytest.mark.parametrize("periods", [1, 2, 7])
def test_periods_of_one_symbol_can_span_multiple_batches(monkeypatch, periods):
    monkeypatch.setattr(periodic_runs, "PERIODS_PER_STEP", periods)
    texts = [
        ["a"] * 40,
        [],
        ["a", "b"] * 21 + ["c"] + ["a", "b", "a"] * 9,
        fibonacci_words(60),
    ]
    assert find_runs_per_text(texts, 4) == [
        reference_find_runs(text, 4) for text in texts
    ]


def test_peak_memory_is_bounded_for_single_repeated_word():
    n_words = 500_000
    words = split_on_whitespace(pa.array(["a " * n_words]))
    tracemalloc.start()
    try:
        runs = find_runs(words)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert list(zip(*runs, strict=True)) == [(0, n_words, 1)]
    assert peak_bytes < 300 * n_words
