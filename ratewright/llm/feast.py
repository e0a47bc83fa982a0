"""Compute the leading eigenpairs of a covariance matrix by contour integration (FEAST; Polizzi, 2009).

The integral of (zI - V)^-1 around an interval projects onto the eigenvectors whose eigenvalues lie in it.
Quadrature reduces the integral to a few complex-shifted solves that filter a block of trial vectors, and
Rayleigh-Ritz extracts the eigenpairs from that block. By Sylvester's law of inertia, the pivot signs of V - sI give
the number of eigenvalues above s. These counts determine the intervals and block sizes, and verify that no
eigenpair was missed.

V is reduced to tridiagonal form once, so the repeated solves and counts never factorise a dense matrix.
"""

import numpy as np

from ratewright.llm.tridiagonal import Tridiagonal

# Nodes on the upper half of the circular contour. The lower half gives the complex conjugates of the same solves.
QUADRATURE_NODES = 8
MAX_ITERATIONS = 20
# Relative to the trace: the smallest eigenvalue distinguishable from rounding error, and the residual tolerance.
NOISE_FLOOR = 1e-12
TOLERANCE = 2e-14


def leading_eigenpairs(
    covariance: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `count` largest eigenvalues in descending order and their unit eigenvectors as columns.

    Returns fewer if the remaining eigenvalues are below the noise floor.
    """
    trace = float(np.trace(covariance))
    values = np.empty(0)
    vectors = np.empty((len(covariance), 0))
    if not trace > 0:
        return values, vectors
    matrix = Tridiagonal(covariance / trace)
    high = 1.5
    n_target = min(count, matrix.above(NOISE_FLOOR))
    # Halve the interval at each step so that small eigenvalues are separated as sharply as large ones.
    while len(values) < n_target:
        low = _choose_lower_bound(matrix, high, n_target)
        if matrix.above(low) > len(values):
            eigenpairs = _eigenpairs_in_interval(matrix, low, high, vectors)
            values = np.append(values, eigenpairs[0])
            vectors = np.hstack([vectors, eigenpairs[1]])
        high = low
    return values[:n_target] * trace, matrix.to_original(vectors[:, :n_target])


def _choose_lower_bound(matrix: Tridiagonal, high: float, n_target: int) -> float:
    """Return a lower bound that is not too close to any eigenvalue.

    The bound is about `high / 2`, or higher if the `n_target` largest eigenvalues still lie above it.
    """
    low, upper = high / 2, high
    for _ in range(8):
        middle = (low + upper) / 2
        low, upper = (
            (middle, upper) if matrix.above(middle) >= n_target else (low, middle)
        )
    margin = max(1e-6 * low, TOLERANCE / 2)
    while matrix.above(low - margin) != matrix.above(low + margin):
        low -= 2 * margin
    return low


def _eigenpairs_in_interval(
    matrix: Tridiagonal, low: float, high: float, known_vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all eigenpairs in an interval in descending order, given the eigenvectors of the eigenvalues above it."""
    centre = (high + low) / 2
    radius = (high - low) / 2
    n_expected = matrix.above(low) - known_vectors.shape[1]
    # With one trial vector per eigenvalue within twice the radius, each iteration damps the rest by a factor of 2**15.
    n_trials = matrix.above(low - radius) - known_vectors.shape[1]
    block = np.random.default_rng(0).standard_normal((len(known_vectors), n_trials))
    node_offsets = radius * np.exp(
        1j * np.pi * (np.arange(QUADRATURE_NODES) + 0.5) / QUADRATURE_NODES
    )
    prev_residual = np.inf
    for _ in range(MAX_ITERATIONS):
        filtered = sum(
            (offset * matrix.solve_shifted(centre + offset, block)).real
            for offset in node_offsets
        )
        basis = np.linalg.qr(np.hstack([known_vectors, filtered])).Q[
            :, known_vectors.shape[1] :
        ]
        values, rotation = np.linalg.eigh(basis.T @ matrix.times(basis))
        block = basis @ rotation
        values, vectors = values[values > low][::-1], block[:, values > low][:, ::-1]
        residual = np.linalg.norm(matrix.times(vectors) - vectors * values, axis=0).max(
            initial=0
        )
        # Small eigenvalues meet the tolerance early, so keep iterating while the residual is still improving.
        is_improving = np.finfo(float).eps * low < residual < prev_residual / 16
        if len(values) == n_expected and residual <= TOLERANCE and not is_improving:
            return values, vectors
        prev_residual = residual
    raise np.linalg.LinAlgError(
        f"the {n_expected} eigenpairs between {low} and {high} of the trace did not converge"
    )
