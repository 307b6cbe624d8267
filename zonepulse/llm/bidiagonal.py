"""Singular values and right singular vectors of a small square matrix, to high relative accuracy.

The matrix is brought to upper bidiagonal form by Householder reflections. The
differential quotient-difference algorithm with shifts (dqds) finds the singular
values without subtracting nearly equal numbers, so small ones are as exact as
large ones. Twisted factorisations give each one's vector.
"""

from __future__ import annotations

import math

import numpy as np

EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector whose reflection sends ``x`` to a multiple of the first axis (zero for a zero ``x``)."""
    size = np.linalg.norm(x)
    v = x.astype(float)
    if size:
        v[0] += math.copysign(size, v[0])
        v /= np.linalg.norm(v)
    return v


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and superdiagonal of an upper bidiagonal form, and the reflections applied on the right."""
    a, n, right = matrix.astype(float), len(matrix), []
    for i in range(n):
        v = _reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i < n - 2:
            v = _reflector(a[i, i + 1 :])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
            right.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _dqds_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One transform of the qd arrays less ``shift``, and the least pivot, negative if the shift was too large."""
    d, least = q[0] - shift, q[0] - shift
    new_q, new_e = [], []
    for i in range(len(e)):
        new_q.append(d + e[i])
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
        least = min(least, d)
    return [*new_q, d], new_e, least


def _least_of_last_two(q: list[float], e: list[float]) -> float:
    """Smaller eigenvalue of the last 2 x 2 part."""
    a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1], e[-1]
    total = a + b + c
    root = math.sqrt(max(0.0, total * total - 4 * a * b))
    return 2 * a * b / (total + root) if total + root else 0.0


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, largest first."""
    found = []
    parts = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while parts:
        q, e, taken = parts.pop()
        damping = 1.0
        while len(q) > 1:
            small = [i for i in range(len(e)) if e[i] <= (EPS * EPS) * (taken + min(q[i], q[i + 1])) or e[i] < 1e-300]
            if small:
                i = small[-1]
                parts.append((q[: i + 1], e[:i], taken))
                q, e = q[i + 1 :], e[i + 1 :]
                continue
            if q[0] < q[-1]:  # the small values should gather at the end
                whole = np.sqrt(q), np.sqrt(e)
                if 4 * q[0] < q[-1] and damping == 1.0 and taken == 0.0:
                    q, e = (whole[0][::-1] ** 2).tolist(), (whole[1][::-1] ** 2).tolist()
                    q, e, _ = _dqds_step(q, e, 0.0)
                    damping = 0.99
                    continue
            shift = damping * _least_of_last_two(q, e)
            new_q, new_e, least = _dqds_step(q, e, shift)
            if least < 0 or not math.isfinite(least):
                damping = damping / 4 if damping > 1e-3 else 0.0
                if damping == 0.0:
                    q, e, _ = _dqds_step(q, e, 0.0)
                    damping = 0.5
                continue
            q, e, taken = new_q, new_e, taken + shift
            damping = min(0.99, damping * 2)
        found.append(q[0] + taken)
    return np.array(sorted(found, reverse=True))


def _twisted(d: np.ndarray, lower: np.ndarray, value: float, avoid: list[np.ndarray]) -> np.ndarray:
    """Unit eigenvector of ``L D L'`` for ``value``, orthogonal to the vectors of ``avoid``.

    The factorisation from the top and the one from the bottom meet at a twist; where the
    pivot there is least, the vector follows from it by multiplications alone.
    """
    n = len(d)
    tiny = max(abs(value), np.abs(d).max()) * 1e-300 + 1e-300
    s, p = np.empty(n), np.empty(n)
    down, up = np.zeros(n), np.zeros(n)
    s[0], p[-1] = -value, d[-1] - value
    for i in range(n - 1):
        pivot = d[i] + s[i] or tiny
        down[i] = d[i] * lower[i] / pivot
        s[i + 1] = down[i] * lower[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        ratio = d[i] / (d[i] * lower[i] ** 2 + p[i + 1] or tiny)
        up[i] = lower[i] * ratio
        p[i] = p[i + 1] * ratio - value
    best = None
    for k in np.argsort(np.abs(s + p + value), kind="stable"):
        z = np.zeros(n)
        z[k] = 1
        for i in range(k - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(k, n - 1):
            z[i + 1] = -up[i] * z[i]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in avoid:
                z = z - (other @ z) * other
        left = np.linalg.norm(z)
        if best is None or left > best[0]:
            best = left, z / (left or 1)
        if left > 0.1:
            break
    return best[1]


def right_singular_vectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Squares of the up to ``most`` largest singular values above zero, and their right vectors as columns."""
    n = len(matrix)
    diagonal, above, right = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, above)
    values = values[values > values[0] * (n * EPS) ** 2] if values[0] > 0 else values[:0]
    values = values[:most]
    # A zero on the diagonal would end the factors early; far below rounding it changes nothing.
    floor = EPS * EPS * np.abs(np.concatenate([diagonal, above])).max()
    a = np.where(np.abs(diagonal) < floor, floor, diagonal)
    vectors = np.zeros((n, len(values)))
    for k, value in enumerate(values):
        close = [vectors[:, j] for j in range(k) if values[j] - value < 1e-3 * values[j]]
        vectors[:, k] = _twisted(a**2, above / a[:-1], value, close)
    for i in range(len(right) - 1, -1, -1):
        vectors[i + 1 :] -= 2 * np.outer(right[i], right[i] @ vectors[i + 1 :])
    return values, vectors
