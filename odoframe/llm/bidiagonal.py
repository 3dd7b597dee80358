"""Singular values and right singular vectors of a small triangular factor.

Householder reflections make the factor bidiagonal.  The differential qd algorithm with
shifts finds its singular values to high relative accuracy, and twisted factorisations give
a singular vector for each without forming products of the factor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TINY = np.finfo(float).tiny
EPS = np.finfo(float).eps
#: Far more sweeps than any matrix needs for one singular value.
MOST_SWEEPS = 1000


def bidiagonalise(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of B, and an orthogonal V with ``factor = U B V'``."""
    a = np.array(factor, float)
    size = a.shape[1]
    right = np.eye(size)

    def reflect(x: np.ndarray) -> np.ndarray:
        v = x / (np.abs(x).max() or 1.0)
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        return v / (np.linalg.norm(v) or 1.0)

    for k in range(size):
        v = reflect(a[k:, k].copy())
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < size - 2:
            v = reflect(a[k, k + 1:].copy())
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]] | None:
    """One transform of squared entries; None if the shift was above the least eigenvalue.  Also returns the pivots."""
    d, new_q, new_e, pivots = q[0] - shift, [], [], []
    for k, off in enumerate(e):
        if d < 0:
            return None
        pivots.append(d)
        new_q.append(d + off)
        ratio = q[k + 1] / max(new_q[-1], TINY)
        new_e.append(off * ratio)
        d = d * ratio - shift
    pivots.append(d)
    return None if d < 0 else (new_q + [d], new_e, pivots)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Eigenvalues of B'B for an unreduced bidiagonal B, falling.

    Every shift is the reciprocal of the inverse's trace, which the pivots of an unshifted
    sweep give: a lower bound on the least eigenvalue, so no sweep loses accuracy.
    """
    found, waiting = [], [((diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0)]
    while waiting:
        q, e, shifted = waiting.pop()
        for _ in range(MOST_SWEEPS):
            if len(q) == 1:
                found.append(q[0] + shifted)
                break
            q, e, pivots = _sweep(q, e, 0.0)
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= (EPS / 4) ** 2 * (shifted + q[k + 1]) or e[k] <= EPS / 4 * shifted), None)
            if cut is not None:
                waiting += [(q[:cut + 1], e[:cut], shifted), (q[cut + 1:], e[cut + 1:], shifted)]
                break
            shift = 0.0 if min(pivots) <= 0 else 1 / sum(1 / p for p in pivots)
            moved = _sweep(q, e, shift) if shift > EPS * shifted else None
            if moved:
                q, e, shifted = moved[0], moved[1], shifted + shift
        else:
            raise ArithmeticError("singular values did not converge")
    return np.sort(np.maximum(found, 0))[::-1]


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """Unit eigenvector of B'B for an eigenvalue of it.

    B'B less the eigenvalue is factored from the top and from the bottom; the two meet where
    the remaining pivot is least, which is where the vector is largest.
    """
    size = len(diagonal)
    off = diagonal[:-1] * above
    main = diagonal ** 2 + np.append(0, above ** 2)
    small = EPS * max(value, TINY)
    down, up = np.empty(size), np.empty(size)
    # stationary and progressive qd transforms: differences of the entries are never formed
    s = -value
    for k in range(size):
        down[k] = diagonal[k] ** 2 + s
        if abs(down[k]) < small:
            down[k] = np.copysign(small, down[k])
        if k < size - 1:
            s = above[k] ** 2 * (s / down[k]) - value
    p = diagonal[-1] ** 2 - value
    pivots = np.empty(size)
    for k in range(size - 1, -1, -1):
        up[k] = p + (above[k - 1] ** 2 if k else 0.0)
        if abs(up[k]) < small:
            up[k] = np.copysign(small, up[k])
        pivots[k] = down[k] + up[k] - (main[k] - value)
        if k:
            p = diagonal[k - 1] ** 2 * (p / up[k]) - value
    start = int(np.abs(pivots).argmin())
    vector = np.zeros(size)
    vector[start] = 1.0
    for k in range(start - 1, -1, -1):
        vector[k] = -off[k] * vector[k + 1] / down[k]
    for k in range(start + 1, size):
        vector[k] = -off[k - 1] * vector[k - 1] / up[k]
    return vector / np.linalg.norm(vector)


@dataclass
class Directions:
    """Unit directions as columns, with their squared singular values, and the sum of all squared ones."""

    vectors: np.ndarray
    squares: np.ndarray
    total: float


def leading_directions(factor: np.ndarray, most: int) -> Directions:
    """The right singular vectors of ``factor`` with the ``most`` largest singular values that aren't zero."""
    diagonal, above, right = bidiagonalise(factor)
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if not scale:
        return Directions(np.zeros((len(diagonal), 0)), np.zeros(0), 0.0)
    diagonal, above = diagonal / scale, above / scale
    above[np.abs(above) <= EPS * (np.abs(diagonal[:-1]) + np.abs(diagonal[1:]))] = 0
    found: list[tuple[float, np.ndarray]] = []
    # parts that don't touch have vectors of their own, so equal values in different parts need no care
    for part in np.split(np.arange(len(diagonal)), np.flatnonzero(above == 0) + 1):
        b, c = diagonal[part], above[part[:-1]]
        values = squared_singular_values(b, c)
        for value in values[:most]:
            vector = np.zeros(len(diagonal))
            vector[part] = twisted_vector(b, c, value)
            found.append((value, vector))
    total = float((diagonal ** 2).sum() + (above ** 2).sum())
    found = sorted((f for f in found if f[0] > EPS ** 2 * len(diagonal) ** 2 * total), key=lambda f: -f[0])[:most]
    vectors: list[np.ndarray] = []
    for _, vector in found:
        for _ in range(2):
            for other in vectors:
                vector = vector - other * (other @ vector)
            vector /= np.linalg.norm(vector)
        vectors.append(vector)
    columns = right @ np.array(vectors).T if vectors else np.zeros((len(diagonal), 0))
    return Directions(columns, np.array([v for v, _ in found]) * scale ** 2, total * scale ** 2)
