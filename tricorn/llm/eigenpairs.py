"""Eigendecomposition of a positive semi-definite matrix using pivoted Cholesky factorisation.

With ``A = L L'``, rotating the columns of ``L`` until they are orthogonal gives ``A = U S² U'``:
their squared norms are the eigenvalues and their directions are the eigenvectors. This preserves
relative accuracy even for the small eigenvalues of a badly scaled matrix (Veselić and Hari, "A Note
on a One-sided Jacobi Algorithm", 1989; Demmel and Veselić, "Jacobi's Method Is More Accurate than
QR", 1992).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_MAX_SWEEPS = 60

# A dimension is treated as linearly dependent on the pivots when the ratio of its residual variance
# to its original variance is at most this tolerance times the number of pivots.
_ROUNDING_TOLERANCE = 64 * _EPSILON


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as rows.

    Signs are chosen so that the largest-magnitude entry of each eigenvector is positive.
    """
    columns = orthogonalise(pivoted_cholesky(matrix)[0])
    norms = np.linalg.norm(columns, axis=1)
    order = np.argsort(-norms, kind="stable")
    vectors = columns[order] / norms[order, None]
    flip_sign = -vectors.min(axis=1, initial=0) > vectors.max(axis=1, initial=0)
    return norms[order] ** 2, np.where(flip_sign[:, None], -vectors, vectors)


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the columns of the Cholesky factor ``L`` as rows, along with their pivot indices.

    The number of columns equals the rank of the matrix. Each step pivots on the dimension with the
    largest residual variance, and ``L`` is triangular in pivot order.
    """
    variances = matrix.diagonal()
    columns = np.zeros_like(matrix)
    residuals = variances.copy()
    pivots = []
    while (residuals > 0).any():
        pivot, rank = int(residuals.argmax()), len(pivots)
        column = (matrix[pivot] - columns[:rank, pivot] @ columns[:rank]) / np.sqrt(
            residuals[pivot]
        )
        column[pivots] = 0
        pivots.append(pivot)
        columns[rank] = column
        residuals -= column**2
        residuals[pivot] = 0
        residuals[residuals <= _ROUNDING_TOLERANCE * len(pivots) * variances] = 0
    return columns[: len(pivots)], pivots


def orthogonalise(columns: np.ndarray) -> np.ndarray:
    """Apply one-sided Jacobi rotations to pairs of vectors until all are mutually orthogonal."""
    columns, tolerance = columns.copy(), 4 * _EPSILON * np.sqrt(columns.shape[1])
    for _ in range(_MAX_SWEEPS):
        converged = True
        for x_idx, y_idx in _round_robin_pairs(len(columns)):
            x, y = columns[x_idx], columns[y_idx]
            xx = np.vecdot(x, x)
            yy = np.vecdot(y, y)
            xy = np.vecdot(x, y)
            to_rotate = np.abs(xy) > tolerance * np.sqrt(xx) * np.sqrt(yy)
            converged &= not to_rotate.any()
            half_diff = (yy - xx)[to_rotate, None] / 2
            xy = xy[to_rotate, None]
            x = x[to_rotate]
            y = y[to_rotate]
            tangent = xy / (half_diff + np.copysign(np.hypot(half_diff, xy), half_diff))
            cosine = 1 / np.hypot(1, tangent)
            columns[x_idx[to_rotate]] = cosine * (x - tangent * y)
            columns[y_idx[to_rotate]] = cosine * (y + tangent * x)
        if converged:
            return columns
    raise ArithmeticError(f"the rotations did not settle in {_MAX_SWEEPS} sweeps")


def _round_robin_pairs(count: int) -> Iterator[np.ndarray]:
    """Yield each index pair once, in round-robin batches of disjoint pairs to rotate together."""
    indices = np.arange(count + count % 2)
    for _ in range(len(indices) - 1):
        pairs = np.stack([indices, indices[::-1]])[:, : len(indices) // 2]
        yield pairs[:, pairs.max(axis=0) < count]
        indices[1:] = np.roll(indices[1:], 1)
