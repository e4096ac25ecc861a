"""Leading eigenvectors of a symmetric matrix.

Householder reflections make the matrix tridiagonal. Sturm counts tell how many eigenvalues lie below
a point, so bisection finds any of them alone. Inverse iteration then gives the vectors.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
#: Eigenvalues closer than this, relative to the matrix, form a cluster: their vectors are made orthogonal.
_CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The diagonal and off-diagonal of a similar tridiagonal matrix, and the reflections that lead to it."""
    a = np.array(matrix, float)
    reflections = []
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        mirror = mirror / size if size else mirror
        reflections.append(mirror)
        # both sides at once: A - v w' - w v'
        w = 2 * a[k + 1 :, k + 1 :] @ mirror
        w -= (w @ mirror) * mirror
        a[k + 1 :, k + 1 :] -= np.outer(mirror, w) + np.outer(w, mirror)
        a[k + 1 :, k] -= 2 * mirror * (mirror @ a[k + 1 :, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def largest(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The `count` largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    size = len(diagonal)
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    tiny = max(np.abs(diagonal).max(), reach.max()) * _EPS**2 + np.finfo(float).tiny
    squares = np.append(0, beside**2)
    wanted = size - np.arange(count)  # the k-th largest has so many eigenvalues up to itself
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below = np.zeros(count, int)
        pivot = np.ones(count)
        for d, b in zip(diagonal, squares, strict=True):
            pivot = d - middle - b / pivot
            pivot[np.abs(pivot) < tiny] = -tiny
            below += pivot < 0
        high = np.where(below >= wanted, middle, high)
        low = np.where(below >= wanted, low, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchanges; zero pivots become `tiny`."""
    size = len(diagonal)
    a, b, x = diagonal.tolist(), [*beside.tolist(), 0.0], right.tolist()
    c = [0.0] * size  # second entry beside the diagonal, from exchanges
    for i in range(size - 1):
        under = float(beside[i])
        if abs(under) > abs(a[i]):
            factor = a[i] / under
            a[i], b[i], c[i], a[i + 1], b[i + 1] = under, a[i + 1], b[i + 1], b[i] - factor * a[i + 1], -factor * b[i + 1]
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            factor = under / (a[i] or tiny)
            a[i + 1] -= factor * b[i]
            x[i + 1] -= factor * x[i]
    for i in reversed(range(size)):
        rest = x[i]
        if i + 1 < size:
            rest -= b[i] * x[i + 1]
        if i + 2 < size:
            rest -= c[i] * x[i + 2]
        x[i] = rest / (a[i] if abs(a[i]) > tiny else tiny)
    return np.array(x)


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues, falling, and their unit eigenvectors as rows.

    The largest entry of each vector is positive, so equal matrices give equal vectors.
    """
    size = len(matrix)
    count = min(count, size)
    diagonal, beside, reflections = tridiagonal(matrix)
    values = largest(diagonal, beside, count)
    norm = max(np.abs(diagonal).max(initial=0), np.abs(beside).max(initial=0)) or 1.0
    vectors = np.zeros((count, size))
    random = np.random.default_rng(0)
    first, shift = 0, np.inf
    for k, value in enumerate(values):
        if k and values[k - 1] - value > _CLUSTER * norm:
            first = k
        # equal eigenvalues need shifts of their own
        shift = min(value, shift - 10 * _EPS * norm) if k > first else value
        x = random.standard_normal(size)
        for _ in range(4):
            x = _solve(diagonal - shift, beside, x / np.abs(x).max(), _EPS * norm)
            x /= np.abs(x).max()
            for _ in range(2):
                x -= vectors[first:k].T @ (vectors[first:k] @ x)
            x /= np.linalg.norm(x)
        vectors[k] = x
    for at in reversed(range(len(reflections))):
        mirror = reflections[at]
        vectors[:, at + 1 :] -= 2 * np.outer(vectors[:, at + 1 :] @ mirror, mirror)
    signs = np.sign(vectors[np.arange(count), np.abs(vectors).argmax(axis=1)])
    return values, vectors * signs[:, None]
