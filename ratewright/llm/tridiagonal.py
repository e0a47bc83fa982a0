"""Householder tridiagonalisation of a symmetric matrix, for linear-time shifted solves and eigenvalue counts."""

import numpy as np

# Reflections for this many columns are applied to the trailing submatrix in a single matrix product.
PANEL_COLUMNS = 32


class Tridiagonal:
    """T = Q'VQ for a symmetric V, where Q is a product of Householder reflections. T has the eigenvalues of V."""

    def __init__(self, matrix: np.ndarray):
        # `_beside` is the off-diagonal: entry i couples rows i - 1 and i, so the first and last entries are 0.
        self._diagonal = []
        self._beside = [0.0]
        self._mirrors = []
        trailing = np.asarray(matrix, float)
        while len(trailing):
            trailing = self._reduce_panel(trailing)

    def above(self, shift: float) -> int:
        """Count the eigenvalues above `shift` as the positive pivots of T - shift I (Sylvester's law of inertia)."""
        count, pivot = 0, 1.0
        for diag, off_diag in zip(self._diagonal, self._beside[:-1], strict=True):
            pivot = (diag - shift - off_diag * off_diag / pivot) or -1e-300
            count += pivot > 0
        return count

    def times(self, block: np.ndarray) -> np.ndarray:
        """Return the matrix product T @ `block`."""
        off_diag = np.array(self._beside[1:-1])[:, None]
        product = np.array(self._diagonal)[:, None] * block
        product[1:] += off_diag * block[:-1]
        product[:-1] += off_diag * block[1:]
        return product

    def solve_shifted(self, shift: complex, rhs: np.ndarray) -> np.ndarray:
        """Solve (shift I - T) X = `rhs`. No pivot is closer to the real axis than `shift`, so none is zero."""
        # The extra last row is zero padding, used both before the first row (index -1) and after the last.
        solution = np.zeros((len(rhs) + 1, rhs.shape[1]), complex)
        pivots = [1.0]
        for row, (diag, off_diag) in enumerate(
            zip(self._diagonal, self._beside[:-1], strict=True)
        ):
            pivots.append(shift - diag - off_diag * off_diag / pivots[-1])
            solution[row] = (rhs[row] + off_diag * solution[row - 1]) / pivots[-1]
        for row in range(len(rhs), 0, -1):
            solution[row - 1] += self._beside[row] / pivots[row] * solution[row]
        return solution[:-1]

    def to_original(self, block: np.ndarray) -> np.ndarray:
        """Return Q @ `block`, which back-transforms eigenvectors of T into eigenvectors of V."""
        block = block.copy()
        for reflector in reversed(self._mirrors):
            block[-len(reflector) :] -= np.outer(
                2 * reflector, reflector @ block[-len(reflector) :]
            )
        return block

    def _reduce_panel(self, matrix: np.ndarray) -> np.ndarray:
        """Reduce the leading panel of columns and return the trailing submatrix.

        Updates are deferred, so within the loop the current matrix is `matrix - left @ right.T`.
        """
        width = min(PANEL_COLUMNS, len(matrix))
        left, right = np.zeros((2, len(matrix), 2 * width))
        for step in range(width):
            column = matrix[step, step:] - left[step:] @ right[step]
            below = slice(step + 1, None)
            reflector, signed_norm = column[1:], 0.0
            if reflector @ reflector > np.finfo(float).tiny:
                # Build the Householder reflector that zeroes the column below the subdiagonal.
                signed_norm = float(
                    np.copysign(np.linalg.norm(reflector), reflector[0])
                )
                reflector[0] += signed_norm
                reflector /= np.linalg.norm(reflector)
                product = matrix[below, below] @ reflector - left[below] @ (
                    reflector @ right[below]
                )
                left[below, step] = right[below, width + step] = reflector
                right[below, step] = left[below, width + step] = 2 * (
                    product - (reflector @ product) * reflector
                )
                self._mirrors.append(reflector)
            self._diagonal.append(float(column[0]))
            self._beside.append(-signed_norm)
        return matrix[width:, width:] - left[width:] @ right[width:].T
