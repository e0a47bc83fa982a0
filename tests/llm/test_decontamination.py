import math
import random
import re

import pyarrow.parquet as pq
import pytest

from ratewright.llm import bloom, decontamination
from ratewright.llm.decontamination import (
    GROWTH,
    decontaminate,
    find_leaks,
    signature_depth,
)
from ratewright.llm.queries import benchmark_leaks
from ratewright.sizing import create_local_df
from tests.llm.support import make_docs_df, replace_random_words, random_words
from tests.support import to_multiset


def make_items_df(spark, rows):
    return create_local_df(spark, rows, "item_id bigint, text string")


def brute_force_leaks(docs, items):
    def get_shingles(text, width):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}

    widths = {
        item: min(5, len(re.findall(r"[^\W_]+", item[1] or ""))) for item in items
    }
    shingles_by_item = {
        item: get_shingles(item[1], width) for item, width in widths.items() if width
    }
    leaks = {}
    for doc_id, text in docs:
        doc_shingles = {
            width: get_shingles(text, width) for width in set(widths.values())
        }
        for item, item_shingles in shingles_by_item.items():
            overlap = len(item_shingles & doc_shingles[widths[item]])
            if 5 * overlap >= 4 * len(item_shingles):
                leaks[
                    doc_id,
                    item[0],
                    overlap,
                    len(item_shingles),
                    overlap / len(item_shingles),
                    widths[item] < 5,
                ] = 1
    return leaks


def record_row_counts(monkeypatch, func_name):
    """Spy on a `decontamination` function and return a list that collects the row count of each call's result."""
    counts = []
    original_func = getattr(decontamination, func_name)

    def wrapper(*args):
        df = original_func(*args)
        counts.append(df.count())
        return df

    monkeypatch.setattr(decontamination, func_name, wrapper)
    return counts


@pytest.fixture(scope="module")
def planted():
    """Return documents and benchmark items of varying lengths, plus edge-case rows.

    The documents contain exact, truncated and edited copies of the items.
    """
    rng = random.Random(1)
    passages = [random_words(rng, length) for length in (2, 5, 9, 14, 30, 60, 200)]
    variants = [
        variant
        for words in passages
        for variant in (
            words,
            words[1:],
            words[2:],
            replace_random_words(rng, words, 1),
        )
    ]
    texts = [
        " ".join(random_words(rng, length) + words + random_words(rng, 3))
        for words in variants
        for length in (0, 2000)
    ]
    noisy_text = "!! ".join(passages[4]).upper()
    docs = [
        *enumerate(texts),
        (100, None),
        (101, ""),
        (None, noisy_text),
        (102, noisy_text),
        (102, noisy_text),
        (102, "clean"),
    ]
    docs += [(103, " ".join(random_words(rng, 100_000) + passages[3]))] + [
        (200 + i, noisy_text) for i in range(60)
    ]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(passages)]
    return docs, [*items, items[3], (None, items[4][1]), (50, None), (51, "?!")]


def test_find_leaks_matches_brute_force(spark, planted):
    docs, items = planted
    leaks_df = find_leaks(
        make_docs_df(spark, docs, "row", "item", "hash", "_cell", "meta.url"),
        make_items_df(spark, items),
    )
    assert to_multiset(leaks_df) == brute_force_leaks(docs, items)


def test_find_leaks_without_broadcast_matches_brute_force(
    spark, planted, as_if_large, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", 0)
    docs, items = planted
    assert to_multiset(
        find_leaks(make_docs_df(spark, docs), make_items_df(spark, items[4:7]))
    ) == brute_force_leaks(docs, items[4:7])


def test_bloom_filter_prunes_hashes_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", 0)
    monkeypatch.setattr(bloom, "FILTER_CELLS", 2**9)
    post_filter_counts = record_row_counts(monkeypatch, "maybe_among")
    rng = random.Random(2)
    items = [(item_id, " ".join(random_words(rng, 24))) for item_id in range(100)]
    docs = [
        (i, f"{' '.join(random_words(rng, 10_000))} {items[i][1]}") for i in range(5)
    ]
    assert to_multiset(
        find_leaks(make_docs_df(spark, docs), make_items_df(spark, items))
    ) == brute_force_leaks(docs, items)
    assert post_filter_counts[0] < 1000


def test_common_phrase_does_not_inflate_candidates_or_hide_leaks(spark, monkeypatch):
    candidate_counts = record_row_counts(monkeypatch, "_candidates")
    rng = random.Random(3)
    short_phrase = random_words(rng, 12)
    long_phrase = random_words(rng, 20)
    questions = [short_phrase + random_words(rng, 12) for _ in range(100)]
    # The long phrase covers exactly 80% of the shingles in the first twelve of these, and just under 80% in the rest.
    questions += [
        long_phrase + random_words(rng, suffix_length)
        for suffix_length in [4] * 12 + [5] * 12
    ]
    excerpts = [short_phrase] * 200 + [
        long_phrase,
        questions[0],
        questions[1][:-4],
        questions[2][:-5],
        questions[-1][:-4],
    ]
    items = list(enumerate(map(" ".join, questions)))
    docs = [
        (doc_id, " ".join(random_words(rng, 100) + words))
        for doc_id, words in enumerate(excerpts)
    ]
    expected = brute_force_leaks(docs, items)
    assert (
        to_multiset(find_leaks(make_docs_df(spark, docs), make_items_df(spark, items)))
        == expected
    )
    assert len(expected) == 27 and candidate_counts[0] < 2 * len(expected)


def test_removes_only_contaminated_rows(spark):
    rows = [
        (1, "so one two three four five six"),
        (1, "clean"),
        (None, "One, two, three, four, five, six!"),
        (None, None),
    ]
    clean_df = decontaminate(
        make_docs_df(spark, rows, "leaked_row"),
        make_items_df(spark, [(0, "one two three four five six")]),
    )
    assert to_multiset(clean_df) == {(1, "clean", "extra"): 1, (None, None, "extra"): 1}


def test_short_items_drop_documents_only_when_enabled(spark):
    docs = make_docs_df(spark, [(1, "the cat"), (2, "a dog")])
    items = make_items_df(spark, [(0, "The")])
    assert decontaminate(docs, items).count() == 2
    assert decontaminate(docs, items, drop_for_short_items=True).collect() == [
        (2, "a dog")
    ]


def test_finds_thousands_of_leaks_in_single_document(spark):
    rng = random.Random(4)
    items = [(item_id, " ".join(random_words(rng, 24))) for item_id in range(5000)]
    docs = make_docs_df(spark, [(1, " ".join(text for _, text in items[1:]))])
    assert to_multiset(find_leaks(docs, make_items_df(spark, items))) == {
        (1, item_id, 20, 20, 1.0, False): 1 for item_id, _ in items[1:]
    }


def test_handles_empty_inputs(spark):
    assert find_leaks(
        make_docs_df(spark, []), make_items_df(spark, [(0, "some item")])
    ).isEmpty()
    assert (
        decontaminate(
            make_docs_df(spark, [(1, "text")]), make_items_df(spark, [])
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    ("doc_size", "item_size"), [(50, 10), (20_000, 10), (20_000, 55), (1_000_000, 1000)]
)
def test_signature_depth_bounds_miss_probability_and_scales_inversely_with_item_size(
    doc_size, item_size
):
    depth = signature_depth(
        int(math.log(doc_size, GROWTH)), int(math.log(item_size, GROWTH)), 0.8, 1e-6
    )
    miss_probability = math.prod(
        max(0, doc_size - depth - k) / (doc_size - k)
        for k in range(math.ceil(0.8 * item_size))
    )
    assert miss_probability <= 1e-6 and depth < 25 * doc_size / item_size


def test_benchmark_leaks_matches_brute_force_on_sample_data(
    spark, sample_dir, sample_texts
):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    assert (
        to_multiset(benchmark_leaks(spark, sample_dir))
        == brute_force_leaks(sample_texts.items(), items)
        != {}
    )
