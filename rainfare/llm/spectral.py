"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of the matrix less a shift is its sign: 1 on the eigenvectors
above the shift and -1 below it. Half of the identity plus that sign projects
onto the upper ones, which splits the matrix into two smaller, independent ones.
Polar factors come from dynamically weighted Halley steps (QDWH), each a QR
decomposition, so badly conditioned matrices take few steps as well.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix that has no zero eigenvalue."""
    size = len(a)
    x = a / np.linalg.norm(a)
    # A bound from below for the smallest singular value; too low only costs steps.
    r = np.linalg.qr(x, mode="r")
    least = max(np.abs(np.diag(r)).min() / size, EPS / size)
    for _ in range(40):
        square = least * least
        d = np.cbrt(4 * (1 - square) / (square * square))
        root = np.sqrt(1 + d)
        a_weight = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b_weight = (a_weight - 1) ** 2 / 4
        c_weight = a_weight + b_weight - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c_weight) * x, np.eye(size)]))
        share = b_weight / c_weight
        after = share * x + (a_weight - share) / np.sqrt(c_weight) * (q[:size] @ q[size:].T)
        after = (after + after.T) / 2
        least = min(1.0, least * (a_weight + b_weight * square) / (1 + c_weight * square))
        change = np.linalg.norm(after - x)
        x = after
        if change < np.cbrt(EPS) and 1 - least < 1e-8:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal matrix whose first columns span upper eigenvectors, and their number."""
    size = len(a)
    centre = np.trace(a) / size
    spread = np.linalg.norm(a - centre * np.eye(size)) / np.sqrt(size)
    # The mean always lies inside the spectrum; the others serve if it hits an eigenvalue.
    shifts = [np.median(np.diag(a)), centre, *(centre + spread * step for step in (0.1, -0.1, 0.03, -0.03, 0.3, -0.3))]
    best = None
    for shift in shifts:
        upper = (np.eye(size) + polar_factor(a - shift * np.eye(size))) / 2
        number = round(np.trace(upper))
        if not 0 < number < size:
            continue
        q, _ = np.linalg.qr(upper @ np.random.default_rng(0).normal(size=(size, number)), mode="complete")
        q, _ = np.linalg.qr(np.hstack([upper @ q[:, :number], q[:, number:] - upper @ q[:, number:]]))
        left_over = np.linalg.norm(q[:, number:].T @ a @ q[:, :number])
        if best is None or left_over < best[0]:
            best = left_over, q, number
        if left_over <= 100 * EPS * size * np.linalg.norm(a):
            break
    return None if best is None else best[1:]


def largest_components(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    size = len(a)
    values, vectors = np.empty(0), np.empty((size, 0))
    noise = EPS * size * np.linalg.norm(a)
    # Parts still to split, the one with the largest eigenvalues last.
    parts = [np.eye(size)]
    while parts and len(values) < wanted:
        basis = parts.pop()
        inner = basis.T @ a @ basis
        inner = (inner + inner.T) / 2
        k = len(inner)
        even = np.linalg.norm(inner - np.trace(inner) / k * np.eye(k)) <= noise
        found = None if k == 1 or even else _split(inner)
        if found is None:
            values = np.append(values, np.diag(inner))
            vectors = np.hstack([vectors, basis])
        else:
            q, number = found
            parts += [basis @ q[:, number:], basis @ q[:, :number]]
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order], vectors[:, order]
