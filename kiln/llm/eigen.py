"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is brought to three diagonals by reflections.  Counting the negative pivots of the shifted matrix (a Sturm
count) tells how many eigenvalues lie below a shift, so bisection finds any of them alone.  Inverse iteration then gives
their vectors; those of eigenvalues that lie close together are kept at right angles to each other.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this part of the matrix's norm form a cluster.
CLUSTER = 1e-3
STEPS = 6


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Main diagonal, side diagonal and the unit vectors of the reflections that lead to them."""
    a = np.array(matrix, dtype=np.float64)
    mirrors = []
    for i in range(len(a) - 2):
        v = a[i + 1:, i].copy()
        length = np.copysign(np.linalg.norm(v), v[0])
        v[0] += length
        if length:
            v /= np.linalg.norm(v)
        mirrors.append(v)
        rest = a[i + 1:, i + 1:]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[i + 1, i] = -length
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(main: np.ndarray, side: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each shift."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    squares = np.concatenate([[0.0], side ** 2])
    pivot, found = np.ones(len(shifts)), np.zeros(len(shifts), dtype=int)
    for d, e in zip(main, squares):
        pivot = d - shifts - e / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        found += pivot < 0
    return found


def largest_eigenvalues(main: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling."""
    around = np.abs(np.concatenate([side, [0.0]])) + np.abs(np.concatenate([[0.0], side]))[:len(main)]
    below, above = np.full(count, (main - around).min()), np.full(count, (main + around).max())
    width = np.abs([below[0], above[0]]).max() * np.finfo(float).eps
    below, above = below - 2 * width, above + 2 * width
    smaller = len(main) - 1 - np.arange(count)  # eigenvalues below the one sought
    while True:
        middle = (below + above) / 2
        if ((middle <= below) | (middle >= above) | (above - below < width / 4)).all():
            return middle
        low = count_below(main, side, middle) <= smaller
        below, above = np.where(low, middle, below), np.where(low, above, middle)


def _solve(main: np.ndarray, side: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solution of a tridiagonal system by elimination, each step with the larger of two pivots."""
    n = len(main)
    upper = np.zeros((n, 3))
    x = right.copy()
    row = [main[0], side[0] if n > 1 else 0.0, 0.0]
    for i in range(n - 1):
        below = [side[i], main[i + 1], side[i + 1] if i + 2 < n else 0.0]
        if abs(below[0]) > abs(row[0]):
            row, below = below, row
            x[i], x[i + 1] = x[i + 1], x[i]
        factor = below[0] / row[0] if row[0] else 0.0
        upper[i] = row
        x[i + 1] -= factor * x[i]
        row = [below[1] - factor * row[1], below[2] - factor * row[2], 0.0]
    upper[n - 1] = row
    upper[np.abs(upper[:, 0]) < least, 0] = least
    for i in range(n - 1, -1, -1):
        x[i] = (x[i] - upper[i, 1:n - i] @ x[i + 1:i + 3]) / upper[i, 0]
        if abs(x[i]) > 1e150:
            x /= abs(x[i])
    return x


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    size = len(matrix)
    norm = np.abs(matrix).sum(axis=0).max() if size else 0.0
    if not norm:
        return np.zeros(count), np.eye(size)[:, :count]
    main, side, mirrors = tridiagonal(matrix / norm)
    values = largest_eigenvalues(main, side, count)
    vectors = np.zeros((size, count))
    start = np.random.default_rng(0)
    first = 0  # of the cluster
    for k in range(count):
        if k and values[k - 1] - values[k] > CLUSTER:
            first = k
        near = vectors[:, first:k]
        x = start.standard_normal(size)
        for _ in range(STEPS):
            x = _solve(main - values[k], side, x, np.finfo(float).eps)
            x /= np.linalg.norm(x)
            for _ in range(2):  # once more, for what rounding left
                x -= near @ (near.T @ x)
            x /= np.linalg.norm(x)
        vectors[:, k] = x
    for i in range(len(mirrors) - 1, -1, -1):
        vectors[i + 1:] -= 2 * np.outer(mirrors[i], mirrors[i] @ vectors[i + 1:])
    return values * norm, vectors
