"""Singular values and right singular vectors of a small triangle, by quotient-difference transforms.

Householder reflections turn the triangle into an upper bidiagonal B. The dqds transform finds the
squares of its singular values with high relative accuracy: every shift is a lower bound of the
smallest square, so nothing is ever subtracted that was not there. The eigenvector of B'B for each
square comes from a twisted factorisation, a downward and an upward one that meet where the pivot is
smallest.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and the orthogonal V with matrix = U B V' for some orthogonal U."""
    a, n = matrix.astype(float).copy(), matrix.shape[1]
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size > 0 else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def squared_singular_values(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Eigenvalues of B'B, falling, from the squares of B's diagonal and superdiagonal."""
    found: list[float] = []
    blocks = [(q.astype(float), e.astype(float), 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        if len(q) == 1:
            found.append(q[0] + shifted)
            continue
        cut = np.flatnonzero(e <= EPS**2 * (np.minimum(q[:-1], q[1:]) + shifted) + TINY)
        if len(cut):
            at = cut[0] + 1
            blocks += [(q[:at], e[:at - 1], shifted), (q[at:], e[at:], shifted)]
            continue
        if 1.5 * q[0] < q[-1]:
            q, e = q[::-1], e[::-1]
        _, _, pivots = _dqds(q, e, 0.0)
        shift = (1 - 8 * EPS * len(q)) / (1 / pivots).sum() if pivots.min() > TINY else 0.0
        new_q, new_e, pivots = _dqds(q, e, shift)
        while shift and pivots.min() < 0:  # rounding alone can do this
            shift = shift / 2 if shift > EPS * q.max() else 0.0
            new_q, new_e, pivots = _dqds(q, e, shift)
        blocks.append((new_q, new_e, shifted + shift))
    return np.sort(found)[::-1]


def _dqds(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One transform with a shift, and its pivots; without one, their inverses add up to the inverse's trace."""
    new_q, new_e, pivots = np.empty_like(q), np.empty_like(e), np.empty_like(q)
    pivots[0] = d = q[0] - shift
    for i in range(len(e)):
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] != 0 else 0.0
        new_e[i] = e[i] * ratio
        pivots[i + 1] = d = d * ratio - shift
    new_q[-1] = d
    return new_q, new_e, pivots


def _factorised(d: np.ndarray, l: np.ndarray, value: float) -> tuple[np.ndarray, ...]:
    """B'B - value factorised downwards (pivots, multipliers, rest) and upwards (multipliers, rest)."""
    n, small = len(d), EPS**2 * max(d.max(), value)
    pivots, down, up, s, p = np.empty(n), np.empty(n - 1), np.empty(n - 1), np.empty(n), np.empty(n)

    def safe(x: float) -> float:
        return x if abs(x) > small else small

    s[0], p[-1] = -value, d[-1] - value
    for i in range(n - 1):
        pivots[i] = safe(s[i] + d[i])
        down[i] = d[i] * l[i] / pivots[i]
        s[i + 1] = down[i] * l[i] * s[i] - value
    pivots[-1] = safe(s[-1] + d[-1])
    for i in range(n - 2, -1, -1):
        ratio = d[i] / safe(d[i] * l[i] ** 2 + p[i + 1])
        up[i] = l[i] * ratio
        p[i] = p[i + 1] * ratio - value
    return pivots, down, s, up, p


def _eigenvector(d: np.ndarray, l: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """The unit eigenvector of B'B for an eigenvalue; ``others`` are those of values close to it.

    ``d`` and ``l`` are the factors of B'B: squares of B's diagonal, and superdiagonal over diagonal."""
    _, down, s, up, p = _factorised(d, l, value)
    twist = int(np.abs(s + p + value).argmin())
    z = np.zeros(len(d))
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, len(z) - 1):
        z[i + 1] = -up[i] * z[i]
    z /= np.linalg.norm(z)
    if not others:
        return z

    def apart(x: np.ndarray) -> np.ndarray:
        for other in others + others:
            x = x - (other @ x) * other
        return x / np.linalg.norm(x)

    # Values this close may share a vector: inverse iteration among the directions that are left.
    pivots, down, *_ = _factorised(d, l, value * (1 + 16 * EPS))
    z = apart(z + np.random.default_rng(len(others)).standard_normal(len(z)) / len(z))
    for _ in range(4):
        for i in range(len(z) - 1):
            z[i + 1] -= down[i] * z[i]
        z /= pivots
        for i in range(len(z) - 2, -1, -1):
            z[i] -= down[i] * z[i + 1]
        z = apart(z / np.linalg.norm(z))
    return z


def principal_directions(triangle: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of a square matrix, falling, and their right singular vectors as columns.

    At most ``count``; none for values that are zero but for rounding."""
    diagonal, above, right = bidiagonalise(triangle)
    largest = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if largest == 0:
        return np.zeros(0), np.zeros((len(diagonal), 0))
    floor = EPS * largest
    diagonal = np.where(np.abs(diagonal) < floor, floor, diagonal)
    cuts = [0, *(np.flatnonzero(np.abs(above) < floor) + 1), len(diagonal)]
    found = []
    for a, b in zip(cuts[:-1], cuts[1:]):  # blocks that nothing connects have their own vectors
        values, vectors = squared_singular_values(diagonal[a:b] ** 2, above[a:b - 1] ** 2), []
        for place, value in enumerate(values[:count]):
            near = [vectors[i] for i in range(place) if values[i] - value < 1e-3 * values[i]]
            vectors.append(_eigenvector(diagonal[a:b] ** 2, above[a:b - 1] / diagonal[a:b - 1], value, near) if b - a > 1 else np.ones(1))
            found.append((value, a, vectors[-1]))
    found.sort(key=lambda one: -one[0])
    least = (len(diagonal) * EPS) ** 2 * found[0][0] * 16
    found = [one for one in found[:count] if one[0] > least]
    return np.array([one[0] for one in found]), np.stack([right[:, a:a + len(z)] @ z for _, a, z in found], axis=1)
