import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from ratewright.llm import similar_embeddings
from ratewright.llm.queries import embedding_duplicates
from ratewright.llm.similar_embeddings import (
    POSITION_BITS,
    WINDOW_STEPS,
    CollisionSearch,
    embedding_groups,
)
from ratewright.llm.tiles import map_tiles
from ratewright.sizing import create_local_df
from tests.llm.support import reference_connected_components
from tests.support import to_multiset

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_clusters(rows):
    ids, vectors, labels = (np.array(column) for column in zip(*rows, strict=True))
    vectors = l2_normalize(vectors.astype(np.float32).astype(np.float64))
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return {
        (vec_id, degree, component_ids[vec_id], component_ids[vec_id] == vec_id): 1
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1), strict=True)
    }


def test_collision_threshold_preserves_recall_and_rejects_unrelated_vectors():
    rng = np.random.default_rng(1)
    search = CollisionSearch()
    vectors = l2_normalize(rng.standard_normal((20_000, 64)))
    neighbours = make_vectors_at_cosine(rng, vectors, search.min_cosine)

    def compute_pass_rate(candidates):
        collisions = (
            np.abs((vectors - candidates) @ search.lines(64, search.n_projections))
            < search.half_window
        ).sum(axis=1)
        return (collisions >= search.min_collisions).mean()

    assert (
        compute_pass_rate(neighbours) >= 0.9995
        and compute_pass_rate(vectors[::-1]) <= 0.001
    )


@pytest.mark.parametrize("bits", [0, 4, 10])
def test_sweeps_preserve_recall_and_prune_most_pairs_within_a_cell(bits):
    rng = np.random.default_rng(1)
    search = CollisionSearch()
    vectors = l2_normalize(rng.standard_normal((20_000, 64)))
    neighbours = make_vectors_at_cosine(rng, vectors, search.min_cosine)
    keys = search.sweep_keys(vectors, bits)
    neighbour_keys = search.sweep_keys(neighbours, bits)
    assert (np.abs(keys - neighbour_keys) <= WINDOW_STEPS).any(axis=1).mean() >= 0.9995
    same_cell = keys >> POSITION_BITS == keys[::-1] >> POSITION_BITS
    assert (np.abs(keys - keys[::-1]) <= WINDOW_STEPS).sum() < 0.4 * same_cell.sum()


@pytest.mark.parametrize("min_cosine", [0.5, 0.93, 0.9999])
def test_8_bit_quantization_preserves_collisions(min_cosine):
    rng = np.random.default_rng(3)
    search = CollisionSearch(min_cosine)
    vectors = l2_normalize(rng.standard_normal((2000, 16)))
    neighbours = make_vectors_at_cosine(rng, vectors, min_cosine)
    collision_mask = (
        np.abs((vectors - neighbours) @ search.lines(16, search.n_projections))
        < search.half_window
    )
    quantized_diffs = (
        (search.marks(vectors) - search.marks(neighbours)).view(np.int8).astype(int)
    )
    assert (np.abs(quantized_diffs[collision_mask]) <= WINDOW_STEPS).all()


def test_only_embeddings_meeting_collision_threshold_are_sent_to_tiles(
    spark, monkeypatch
):
    def spy_map_tiles(tiled_df, *args):
        captured_inputs.append(tiled_df.toArrow())
        return map_tiles(tiled_df, *args)

    captured_inputs = []
    rng = np.random.default_rng(4)
    monkeypatch.setattr(similar_embeddings, "map_tiles", spy_map_tiles)
    base_vectors = l2_normalize(rng.standard_normal((1500, 256)))
    vectors = np.vstack(
        [base_vectors, make_vectors_at_cosine(rng, base_vectors[:20], 0.97)]
    )
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]
    assert to_multiset(
        embedding_groups(create_local_df(spark, rows, EMBEDDINGS_SCHEMA))
    ) == brute_force_clusters(rows)
    screening_input, verification_input = captured_inputs
    assert (
        "embedding" not in screening_input.column_names
        and verification_input.num_rows < 0.02 * screening_input.num_rows
    )


@pytest.mark.parametrize("cell_vectors", [512, 4])
def test_clusters_match_brute_force_with_and_without_routing(
    spark, as_if_large, monkeypatch, cell_vectors
):
    monkeypatch.setattr(similar_embeddings, "VECTORS_PER_BLOCK", 50)
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((100, 32)))
    duplicates = np.repeat(base_vectors[:1], 150, axis=0)
    chain = [base_vectors[1:2]]
    for _ in range(9):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.94))
    parts = [
        base_vectors,
        make_vectors_at_cosine(rng, base_vectors, 0.931),
        make_vectors_at_cosine(rng, base_vectors, 0.929),
        make_vectors_at_cosine(rng, duplicates, 0.965),
        duplicates[:50],
        *chain,
    ]
    vectors = np.vstack(parts) * 3
    rows = [
        (int(vec_id), vectors[i].tolist(), int(i % 10 == 5))
        for i, vec_id in enumerate(rng.permutation(len(vectors)))
    ]
    result = embedding_groups(
        create_local_df(spark, rows, EMBEDDINGS_SCHEMA),
        CollisionSearch(cell_vectors=cell_vectors),
    )
    assert to_multiset(result) == brute_force_clusters(rows)


def test_invalid_or_incompatible_vectors_form_singleton_clusters(spark):
    invalid_rows = [
        (None, 1),
        ([], 1),
        ([0.0, -0.0], 1),
        ([1.0, None], 1),
        ([1.0, math.nan], 1),
        ([math.inf, 0.0], 1),
        ([1.0, 0.0], None),
    ]
    singleton_rows = [
        (vec_id, *row)
        for vec_id, row in enumerate(
            [*invalid_rows, *invalid_rows, ([1.0, 0.0, 0.0], 1), ([1.0, 0.0], 2)], 10
        )
    ]
    linked_rows = [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [3e38, 3e36], 1),
        (3, [1e-40, 0.0], 1),
        (4, [1.0, -0.0], 1),
    ]
    rows = [
        (*row, "extra", "extra")
        for row in [*singleton_rows, *linked_rows, (None, [1.0, 0.0], 1)]
    ]
    expected = {(vec_id, 0, vec_id, True): 1 for vec_id, *_ in singleton_rows} | {
        (vec_id, 3, 1, vec_id == 1): 1 for vec_id, *_ in linked_rows
    }
    assert (
        to_multiset(
            embedding_groups(
                create_local_df(
                    spark, rows, f"{EMBEDDINGS_SCHEMA}, node string, n_links string"
                )
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(create_local_df(spark, [], EMBEDDINGS_SCHEMA)).isEmpty()


def test_embedding_duplicates_query_on_sample(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    ]
    assert to_multiset(embedding_duplicates(spark, sample_dir)) == brute_force_clusters(
        rows
    )
