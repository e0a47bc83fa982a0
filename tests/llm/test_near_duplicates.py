import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ratewright.llm import components, near_duplicates
from ratewright.llm.components import connected_components
from ratewright.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from ratewright.llm.odd_sketches import Sketcher
from ratewright.llm.queries import document_duplicates
from ratewright.sizing import create_local_df
from tests.llm.support import (
    make_docs_df,
    replace_random_words,
    random_words,
    reference_connected_components,
)
from tests.support import to_multiset, session_settings


def brute_force_clusters(texts, width):
    def get_shingles(text):
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    def meets_jaccard_threshold(left, right):
        min_size, max_size = sorted([len(left), len(right)])
        return 5 * min_size >= 4 * max_size > 0 and 5 * len(left & right) >= 4 * len(
            left | right
        )

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    cluster_ids = reference_connected_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if meets_jaccard_threshold(shingles[a], shingles[b])
        ],
    )
    return {
        (doc_id, len(shingles[doc_id]), cluster_id, cluster_id == doc_id): 1
        for doc_id, cluster_id in cluster_ids.items()
    }


@pytest.mark.parametrize("similarity", [0.8, 0.9, 0.98])
def test_odd_sketches_estimate_high_similarity_accurately(similarity):
    rng = random.Random(1)
    sketcher = Sketcher(shingle_words=1)
    n_trimmed = round(200 * (1 - similarity) / 2)
    texts = [
        " ".join(part)
        for words in (random_words(rng, 200) for _ in range(300))
        for part in (words[n_trimmed:], words[:-n_trimmed])
    ]
    fingerprints = sketcher.fingerprints(pa.array(texts))
    sketches, bands = (
        np.array(fingerprints[column].to_pylist()).view(np.uint64)
        for column in ("sketch", "bands")
    )
    hamming_distances = np.bitwise_count(sketches[::2] ^ sketches[1::2]).sum(axis=1)
    errors = sketcher.estimate(hamming_distances) - similarity
    assert abs(errors.mean()) < 0.004 and errors.std() < 0.05 * np.sqrt(1 - similarity)
    assert (
        hamming_distances.max()
        <= sketcher.max_odd_bits
        < np.bitwise_count(sketches[:-2] ^ sketches[2:]).sum(axis=1).min()
    )
    assert (bands[::2] == bands[1::2]).any(axis=1).all()


def test_connected_components_handles_chains_and_stars_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(components, "MAX_LINKS_IN_MEMORY", 20)
    shuffled_nodes = random.Random(2).sample(range(100, 200), 100)
    edges = [(node, node + 1) for node in range(-20, 20)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:], strict=False)
    )
    edges += [(999, leaf) for leaf in range(300, 400)] + [(5000, 5000), (300, 999)]
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        actual = to_multiset(
            connected_components(create_local_df(spark, edges, "a bigint, b bigint"))
        )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {edge: 1 for edge in expected.items() if edge[0] != edge[1]}


def test_groups_near_threshold_match_brute_force_with_small_tiles(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "SKETCHES_PER_BLOCK", 16)
    monkeypatch.setattr(near_duplicates, "MEMBERS_PER_LANE", 5)
    rng = random.Random(3)
    dense_base = random_words(rng, 100)
    sparse_base = random_words(rng, 100)
    sliding_base = random_words(rng, 400)
    word_lists = [
        replace_random_words(rng, dense_base, rng.choice([0, 1, 1, 6]))
        for _ in range(120)
    ]
    word_lists += [
        replace_random_words(rng, sparse_base, rng.choice([3, 3, 4])) for _ in range(80)
    ]
    word_lists += [sliding_base[start : start + 91] for start in range(0, 300, 10)]
    rng.shuffle(word_lists)
    texts = dict(enumerate(map(" ".join, word_lists)))
    assert to_multiset(
        near_duplicate_groups(
            make_docs_df(spark, texts.items()), Sketcher(shingle_words=2)
        )
    ) == brute_force_clusters(texts, 2)


def test_pages_sharing_boilerplate_are_pruned_before_tiling(spark, monkeypatch):
    tiled_row_counts = []
    original_func = near_duplicates.cut_into_tiles
    monkeypatch.setattr(near_duplicates, "SKETCHES_PER_BLOCK", 16)
    monkeypatch.setattr(
        near_duplicates,
        "cut_into_tiles",
        lambda *args: tiled_row_counts.append(original_func(*args).count())
        or original_func(*args),
    )
    rng = random.Random(5)
    boilerplate = random_words(rng, 80)
    pages = [boilerplate + random_words(rng, 20) for _ in range(900)]
    # Add near-duplicates of some pages, plus pages with so little unique text that they match on boilerplate alone.
    pages += [replace_random_words(rng, page, 2) for page in pages[::30]] + [
        boilerplate + random_words(rng, size) for size in range(5, 14)
    ]
    texts = dict(enumerate(map(" ".join, pages)))
    groups_df = near_duplicate_groups(
        make_docs_df(spark, texts.items()), Sketcher(shingle_words=2)
    )
    assert (
        to_multiset(groups_df) == brute_force_clusters(texts, 2)
        and tiled_row_counts[0] < len(pages) / 2
    )


def test_groups_match_brute_force_on_edge_case_texts(spark):
    rng = random.Random(4)
    long_doc = random_words(rng, 100_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "one\t",
        "É",
        "é",
        "a b",
        "A  B",
        "a b",
        "x " * 50,
        "x " * 9,
    ]
    texts = dict(
        enumerate(
            [
                *texts,
                " ".join(long_doc),
                " ".join(replace_random_words(rng, long_doc, 500)),
                " ".join(long_doc[:70_000]),
            ]
        )
    )
    docs = make_docs_df(
        spark, [*texts.items(), (4, "One"), (None, "one")], "kept", "band", "digest"
    )
    assert to_multiset(near_duplicate_groups(docs)) == brute_force_clusters(texts, 5)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (1, "first"),
        (1, "first"),
        (2, "second"),
        (3, "first"),
        (3, "second"),
        (4, "third"),
        (None, "first"),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(
        make_docs_df(spark, rows, "kept_id", "place")
    )
    assert to_multiset(deduplicated_df) == {
        (*row, "extra", "extra"): 1
        for row in [(1, "first"), (4, "third"), (None, "first"), (5, None)]
    }


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_docs_df(spark, [])).isEmpty()


def test_document_duplicates_matches_brute_force_on_sample_data(
    spark, sample_dir, sample_texts
):
    assert to_multiset(document_duplicates(spark, sample_dir)) == brute_force_clusters(
        sample_texts, 2
    )
