"""Test whitening against a dense eigendecomposition. All vectors are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm import feast
from ratewright.llm.feast import leading_eigenpairs
from ratewright.llm.tridiagonal import Tridiagonal
from ratewright.llm.whitening import Whitening, fit_whitening
from ratewright.sizing import create_local_df
from tests.support import physical_plan, stopped_before_publishing

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
SPECTRA = {
    "spread": np.linspace(1, 2, 40),
    "graded": 10.0 ** -np.arange(11),
    "clustered": 1 + 1e-10 * np.arange(30),
    "tied": [4, 4, 4, 2, 2, 1, 1, 1, 1, 1],
    "on the ends of the intervals": [0.75, 0.1875, 0.046875, 0.015625],
    "singular": [3, 2, 1, 0, 0, 0, 0, 0, 0, 0],
    "one": [5],
    "wide": 1 / np.arange(1, 301),
}


def make_matrix_with_spectrum(spectrum, seed=0):
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(spectrum), len(spectrum)))
    ).Q
    return rotation * np.asarray(spectrum, float) @ rotation.T


def assert_leading_eigenpairs(matrix, spectrum, count):
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, count)
    expected = sorted((value for value in spectrum if value), reverse=True)[:count]
    scale = np.trace(matrix)
    np.testing.assert_allclose(eigenvalues, expected, rtol=0, atol=1e-14 * scale)
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, rtol=0, atol=1e-14 * scale
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(expected)), rtol=0, atol=1e-13
    )


def make_vectors_df(spark, vectors):
    return create_local_df(spark, list(enumerate(vectors)), VECTORS_SCHEMA).repartition(
        3
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_finds_all_leading_eigenpairs(name):
    for matrix in (
        make_matrix_with_spectrum(SPECTRA[name]),
        np.diag(np.asarray(SPECTRA[name], float)),
    ):
        assert_leading_eigenpairs(matrix, SPECTRA[name], 8)


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 1e-6, 0.5, 1, 1 + 1e-7, 2, 3, 1000]),
        min_size=1,
        max_size=20,
    ),
    st.integers(1, 20),
)
def test_finds_leading_eigenpairs_for_generated_spectra(spectrum, count):
    assert_leading_eigenpairs(
        make_matrix_with_spectrum(spectrum, count), spectrum, count
    )


def test_inertia_counts_eigenvalues_above_shift():
    tridiagonal = Tridiagonal(make_matrix_with_spectrum([-2, 0, 1, 1, 7]))
    assert [tridiagonal.above(shift) for shift in (-3, -1, 0.5, 1.5, 8)] == [
        5,
        4,
        3,
        1,
        0,
    ]
    assert Tridiagonal(np.array([[1.0, 1.0], [1.0, 1.0]])).above(1.0) == 1


@pytest.mark.parametrize("size", [1, 2, 31, 32, 33, 100])
def test_tridiagonal_multiply_and_solve_match_dense_matrix(size):
    matrix = make_matrix_with_spectrum(np.linspace(0, 1, size))
    tridiagonal = Tridiagonal(matrix)
    identity = np.eye(size)
    shift = 0.3 + 0.01j
    rotation = tridiagonal.to_original(identity)
    np.testing.assert_allclose(
        rotation @ tridiagonal.times(rotation.T), matrix, atol=1e-14
    )
    inverse = rotation @ tridiagonal.solve_shifted(shift, rotation.T)
    np.testing.assert_allclose(
        (shift * identity - matrix) @ inverse, identity, atol=1e-12
    )


def test_finds_leading_eigenpairs_in_high_dimensions():
    spectrum = 1 / np.arange(1, 1025)
    assert_leading_eigenpairs(make_matrix_with_spectrum(spectrum), spectrum, 64)


def test_eigensolver_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(feast, "MAX_ITERATIONS", 1)
    with pytest.raises(np.linalg.LinAlgError):
        leading_eigenpairs(make_matrix_with_spectrum(SPECTRA["spread"]), 8)


def test_whitening_matches_dense_fit_with_large_mean(spark):
    matrix = (
        np.random.default_rng(1).standard_normal((400, 20))
        @ make_matrix_with_spectrum(np.arange(1, 21))
        + 1e8
    )
    df = make_vectors_df(spark, matrix.tolist())
    whitening = fit_whitening(df)
    whitened_df = whitening.transform(df)
    actual = np.array([row.whitened for row in whitened_df.orderBy("vec_id").collect()])

    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(matrix.T, bias=True))
    expected = ((matrix - matrix.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues))[
        :, ::-1
    ][:, :8]
    np.testing.assert_allclose(
        actual * np.sign(actual[0] * expected[0]), expected, atol=1e-6
    )
    np.testing.assert_allclose(
        whitening.explained, eigenvalues[::-1][:8] / eigenvalues.sum(), rtol=1e-9
    )
    assert whitening.identity_error(whitened_df) < 1e-9
    assert whitening.identity_error(whitened_df.filter("vec_id < 20")) > 0.1


def test_saved_model_round_trips_and_survives_interrupted_save(spark, tmp_path):
    train_df, new_df = (
        make_vectors_df(spark, batch.tolist())
        for batch in np.random.default_rng(2).random((2, 50, 12))
    )
    whitening = fit_whitening(train_df)
    empty_model = fit_whitening(make_vectors_df(spark, []))
    empty_model.save(spark, str(tmp_path))
    assert Whitening.load(spark, str(tmp_path)).components.shape == (0, 0)

    whitening.save(spark, str(tmp_path))
    with stopped_before_publishing():
        empty_model.save(spark, str(tmp_path))
    loaded = Whitening.load(spark, str(tmp_path))
    assert sorted(loaded.transform(new_df).collect()) == sorted(
        whitening.transform(new_df).collect()
    )
    assert loaded.explained.tolist() == whitening.explained.tolist()


def test_handles_invalid_vectors_duplicate_rows_and_column_name_collisions(spark):
    valid = [[1.0, 0.0, 5.0], [-1.0, 0.0, 5.0], [0.0, 1.0, 5.0], [0.0, -1.0, 5.0]] * 2
    invalid = [
        None,
        [],
        [1.0],
        [1.0, None, 2.0],
        [float("nan"), 0.0, 0.0],
        [0.0, float("inf"), 0.0],
        [1.0] * 100_000,
    ]
    schema = f"{VECTORS_SCHEMA}, whitened string, size string, `meta.url` string"
    df = create_local_df(
        spark,
        [(None, vector, "old", "extra", "extra") for vector in valid + invalid],
        schema,
    )
    whitening = fit_whitening(df)
    assert (whitening.n, whitening.totals.tolist()) == (8, [0, 0, 40])
    assert whitening.explained == pytest.approx([0.5, 0.5])

    whitened_df = whitening.transform(df)
    assert whitened_df.columns == df.columns and "Exchange" not in physical_plan(
        whitened_df
    )
    norms = [
        row.whitened and np.linalg.norm(row.whitened) for row in whitened_df.collect()
    ]
    assert norms == [pytest.approx(2**0.5)] * len(valid) + [None] * len(invalid)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[0.1, 0.7]] * 3])
def test_zero_variance_input_has_no_components(spark, vectors):
    df = make_vectors_df(spark, vectors)
    whitening = fit_whitening(df)
    assert len(whitening.variances) == 0
    assert [row.whitened for row in whitening.transform(df).collect()] == [
        vector and [] for vector in vectors
    ]
