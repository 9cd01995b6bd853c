"""Eigenvalues and eigenvectors of a scatter matrix that grows by one vector at a time.

Everything here works on small matrices and needs no Spark.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_EPS = np.finfo(float).eps

TOLERANCE = 1e-12
"""Relative error of a root; eigenvectors are orthogonal to all digits whatever it is."""


class Spectrum(NamedTuple):
    """``n`` vectors with their mean, and the eigenvalues (ascending) and eigenvectors (columns) of
    the sum of their outer products about that mean."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


def empty(size: int) -> Spectrum:
    return Spectrum(0, np.zeros(size), np.zeros(size), np.eye(size))


def secular_roots(d: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """The differences d[j] - x[i] for the roots x of 1 + sum(squares / (d - x)) = 0.

    One root lies between any two neighbours of the ascending ``d``, the last one behind them. A root is
    kept as its distance from the nearer neighbour, so that no digits cancel. Steps solve a model with
    both neighbouring poles; one that leaves the known interval is replaced by halving it.
    """
    k = len(d)
    upper = np.append(d[1:], d[-1] + squares.sum())
    middle = (d + upper) / 2
    at_middle = 1 + (squares / (d - middle[:, None])).sum(axis=1)
    base = np.where((at_middle >= 0) | (np.arange(k) == k - 1), d, upper)
    gaps = d - base[:, None]
    low, high = d - base, upper - base
    low, high = np.where(at_middle < 0, middle - base, low), np.where(at_middle >= 0, middle - base, high)
    x = (low + high) / 2
    below = np.tri(k, dtype=bool)
    inner = np.arange(k) < k - 1
    with np.errstate(all="ignore"):
        for _ in range(100):
            delta = gaps - x[:, None]
            terms = squares / delta
            f = 1 + terms.sum(axis=1)
            found = np.abs(f) <= TOLERANCE * (1 + np.abs(terms).sum(axis=1))
            if found.all():
                break
            low, high = np.where(f < 0, x, low), np.where(f >= 0, x, high)
            slopes = terms / delta
            left = np.where(below, slopes, 0).sum(axis=1)
            right = slopes.sum(axis=1) - left
            near, far = np.diagonal(delta), np.append(np.diagonal(delta, 1), 0)
            c = f - near * left - far * right
            a = (near + far) * f - near * far * (left + right)
            b = near * far * f
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(inner, np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root)), near + near * near * left / c)
            following = x + step
            following = np.where((following >= low) & (following <= high), following, (low + high) / 2)
            following = np.where(found, x, np.where(following == 0, x / 1024, following))
            if (following == x).all():
                break
            x = following
    return gaps - x[:, None]


def add_outer_product(values: np.ndarray, vectors: np.ndarray, v: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors after adding ``weight`` times the outer product of ``v``.

    Directions that ``v`` does not touch keep their eigenvalue. Of two nearly equal eigenvalues, one is
    freed from ``v`` by turning their eigenvectors. The secular equation gives the rest.
    """
    z = np.sqrt(weight) * (v @ vectors)
    size = np.sqrt(z @ z)
    scale = 8 * _EPS * max(values[-1], size * size)
    if not size * size > 0:
        return values, vectors
    values, vectors = values.copy(), vectors.copy()
    touched = np.abs(z) * size > scale
    active = np.flatnonzero(touched)
    if (np.diff(values[active]) <= scale).any():
        for i, j in zip(active[:-1], active[1:]):
            if values[j] - values[i] <= scale:
                r = np.hypot(z[i], z[j])
                c, s = z[j] / r, z[i] / r
                vectors[:, i], vectors[:, j] = c * vectors[:, i] - s * vectors[:, j], s * vectors[:, i] + c * vectors[:, j]
                z[i], z[j] = 0.0, r
                touched[i] = False
        active = np.flatnonzero(touched)
    d = values[active]
    delta = secular_roots(d, z[active] ** 2)
    apart = d - d[:, None]
    np.fill_diagonal(apart, -1.0)
    exact = np.sqrt(np.abs(np.prod(delta / apart, axis=0)))
    turned = np.copysign(exact, z[active]) / delta
    turned /= np.sqrt((turned ** 2).sum(axis=1))[:, None]
    vectors[:, active] = vectors[:, active] @ turned.T
    values[active] = d - np.diagonal(delta)
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def add_vector(s: Spectrum, x: np.ndarray) -> Spectrum:
    """The spectrum with one more vector, centred on the mean so far."""
    off = x - s.mean
    values, vectors = add_outer_product(s.values, s.vectors, off, s.n / (s.n + 1)) if s.n else (s.values, s.vectors)
    return Spectrum(s.n + 1, s.mean + off / (s.n + 1), values, vectors)


def combine(a: Spectrum, b: Spectrum) -> Spectrum:
    """The spectrum of both sets of vectors: each direction of ``b``, then the distance of the means."""
    if not a.n or not b.n:
        return a if a.n else b
    n, off = a.n + b.n, b.mean - a.mean
    values, vectors = a.values, a.vectors
    for value, direction in zip(b.values, b.vectors.T):
        if value > 0:
            values, vectors = add_outer_product(values, vectors, direction, value)
    values, vectors = add_outer_product(values, vectors, off, a.n * b.n / n)
    return Spectrum(n, a.mean + off * (b.n / n), values, vectors)
