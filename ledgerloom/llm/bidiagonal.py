"""Right singular vectors of a small triangular matrix by way of its bidiagonal form.

Householder reflections turn the matrix into a bidiagonal one, dqds finds the
singular values to high relative accuracy, and a twisted factorisation at each
value gives its vector. Vectors of values that lie close together come out of
this nearly parallel; rotations make them orthogonal at the end.

The matrix has as many rows and columns as the data has dimensions, so all of
this takes one process.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of Q'RP, and P."""
    a, p = r.astype(float).copy(), np.eye(len(r))
    n = len(a)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        norm = np.linalg.norm(x)
        if norm == 0 or len(x) < 2:
            return None
        v = x / norm
        v[0] += np.copysign(1.0, v[0])
        return v / np.linalg.norm(v)

    for k in range(n):
        if (v := reflector(a[k:, k])) is not None:
            a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < n and (v := reflector(a[k, k + 1 :])) is not None:
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
            p[:, k + 1 :] -= 2 * np.outer(p[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), p


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential quotient-difference step; None if ``shift`` exceeds the smallest value."""
    d, q_new, e_new = q[0] - shift, [], []
    for k in range(len(e)):
        if d < 0:
            return None
        q_new.append(d + e[k])
        ratio = q[k + 1] / q_new[k] if q_new[k] else 1.0
        e_new.append(e[k] * ratio)
        d = d * ratio - shift
    return (q_new + [d], e_new) if d >= 0 else None


def squared_values(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Squared singular values, descending, of a bidiagonal matrix given by the squares of its entries."""
    found, blocks = [], [(list(map(float, q)), list(map(float, e)), 0.0)]
    while blocks:
        q, e, total = blocks.pop()
        while q:
            small = [k for k in range(len(e)) if e[k] <= (8 * EPS) ** 2 * (total + min(q[k], q[k + 1])) or e[k] < TINY]
            if small:  # the parts have nothing to do with each other
                cuts = [0, *[k + 1 for k in small], len(q)]
                blocks += [(q[a:b], e[a : b - 1], total) for a, b in zip(cuts[:-1], cuts[1:])]
                break
            if len(q) == 1:
                found.append(total + q[0])
                break
            # The smaller value of the last two rows guesses the smallest one from above.
            half = (q[-2] + e[-1] + q[-1]) / 2
            guess = q[-2] * q[-1] / (half + np.sqrt(max(half * half - q[-2] * q[-1], 0.0))) if half else 0.0
            for shift in (guess * (1 - 1e-3), guess * 0.75, guess / 4, guess / 64, 0.0):
                if done := _step(q, e, shift):
                    (q, e), total = done, total + shift
                    break
    return np.sort(found)[::-1]


def _twisted(d: np.ndarray, low: np.ndarray, value: float) -> np.ndarray:
    """The eigenvector of L diag(d) L' at ``value``, twisted where it is largest."""
    n, least = len(d), EPS * EPS * max(abs(value), d.max(), TINY)
    safe = lambda x: x if abs(x) > least else least
    down, up = np.empty(n - 1), np.empty(n - 1)
    s, p = np.empty(n), np.empty(n)
    s[0] = -value
    for k in range(n - 1):
        down[k] = d[k] * low[k] / safe(s[k] + d[k])
        s[k + 1] = down[k] * low[k] * s[k] - value
    p[-1] = d[-1] - value
    for k in range(n - 2, -1, -1):
        share = d[k] / safe(d[k] * low[k] ** 2 + p[k + 1])
        up[k] = low[k] * share
        p[k] = p[k + 1] * share - value
    twist = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(n)
    z[twist] = 1.0
    for k in range(twist - 1, -1, -1):
        z[k] = -down[k] * z[k + 1]
    for k in range(twist, n - 1):
        z[k + 1] = -up[k] * z[k]
    return z / np.linalg.norm(z)


def _made_orthogonal(r: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rotates pairs of columns of ``v`` until those of ``r @ v`` are orthogonal; and the squared lengths of these."""
    v = np.linalg.qr(v)[0]
    image = r @ v
    for _ in range(60):
        product = image.T @ image
        scale = np.sqrt(np.outer(np.diag(product), np.diag(product)))
        off = np.triu(np.abs(product) > 4 * len(r) * EPS * np.maximum(scale, EPS * np.trace(product)), 1)
        if not off.any():
            break
        for i, j in np.argwhere(off):
            a, b, c = image[:, i] @ image[:, i], image[:, j] @ image[:, j], image[:, i] @ image[:, j]
            if c:
                turn = (b - a) / (2 * c)
                t = (1.0 if turn >= 0 else -1.0) / (abs(turn) + np.hypot(1.0, turn))
                cos = 1 / np.hypot(1.0, t)
                rotation = cos * np.array([[1.0, t], [-t, 1.0]])
                image[:, [i, j]], v[:, [i, j]] = image[:, [i, j]] @ rotation, v[:, [i, j]] @ rotation
    return v, (image**2).sum(0)


def right_singular(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a square matrix, descending, and its right singular vectors as columns."""
    scale = np.abs(r).max() if r.size else 0.0
    if not scale:
        return np.zeros(len(r)), np.eye(len(r))
    r = r / scale
    diagonal, above, p = bidiagonalise(r)
    diagonal = np.where(np.abs(diagonal) < EPS * EPS, EPS * EPS, diagonal)
    above = np.where(np.abs(above) < EPS * EPS, 0.0, above)
    # Rows between zeros of the superdiagonal have vectors of their own.
    cuts, z = [0, *(np.flatnonzero(above == 0) + 1), len(r)], np.zeros_like(r)
    for a, b in zip(cuts[:-1], cuts[1:]):
        d, low = diagonal[a:b] ** 2, above[a : b - 1] / diagonal[a : b - 1]
        values = squared_values(d, above[a : b - 1] ** 2)
        z[a:b, a:b] = np.stack([_twisted(d, low, x) for x in values], 1) if b - a > 1 else 1.0
    v, values = _made_orthogonal(r, p @ z)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale**2, v[:, order]
