"""Spectral divide and conquer against numpy, and whitening with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from rainfare.llm.spectral import largest_components
from rainfare.llm.whitening import whitened_vectors

SCHEMA = "vec_id bigint, embedding array<float>, component int"


@pytest.mark.parametrize(
    "values", [[5.0, 4, 3, 2, 1], [3.0, 3, 2, 1, 1], [7.0, 0, 0], [0.0, 0], [2.0], 2.0 ** -np.arange(40), np.arange(90.0)]
)
def test_components_equal_numpys(values):
    values = np.sort(np.array(values))[::-1]
    q, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))
    matrix = q * values @ q.T
    found, vectors = largest_components((matrix + matrix.T) / 2, 8)
    scale = max(values[0], 1e-300)
    assert np.abs(found - values[:8]).max() <= 1e-13 * scale
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-13 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-13


def test_whitened_values_and_exact_deviations(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(300, 12)) @ np.diag(np.arange(1, 13)) / 12).astype(np.float32)
    odd = [(900, None, 0), (901, [None] * 12, 0), (902, [float("nan")] * 12, 0), (903, [float("inf")] + [0.0] * 11, 0), (904, [], 0)]
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)] + odd + [(0, x[0].tolist(), 0)], SCHEMA)
    rows = sorted(whitened_vectors(table.repartition(3)).collect())
    assert len(rows) == 301 * 8 and {r.vec_id for r in rows} == set(range(300))
    whole = [[int(np.floor(1024 * float(c))) + 100_000 for c in v] for v in [x[0], *x]]
    n, sums = 301, [sum(c) for c in zip(*whole)]
    exact = {max(i - 1, 0): sum((n * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(whole)}
    assert all(r.n == n and r.deviation == exact[r.vec_id] for r in rows)
    covariance = np.cov(np.array(whole, float).T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    expected = (np.array(whole, float) - np.mean(whole, 0)) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = {(r.vec_id, r.component): r for r in rows}
    for component in range(1, 9):
        column = np.array([got[max(i - 1, 0), component].whitened for i in range(n)])
        assert min(np.abs(column - s * expected[:, component - 1]).max() for s in (1, -1)) < 1e-9
        assert abs(got[0, component].explained - values[-component] / values.sum()) < 1e-12
    assert rows[0].identity_error < 1e-12


def test_lengths_apart_and_nothing_to_whiten(spark):
    table = spark.createDataFrame([(1, [1.0], 0), (2, [3.0], 0), (3, [1.0, 1.0], 0), (4, [1.0, 1.0], 0)], SCHEMA)
    got = {(r.vec_id, r.component): r for r in whitened_vectors(table).collect()}
    assert {abs(got[i, 1].whitened) for i in (1, 2)} == {1.0} and got[1, 1].n == 2
    assert set(got) == {(1, 1), (2, 1), (3, 1), (3, 2), (4, 1), (4, 2)}
    assert got[3, 1].whitened is None and got[3, 1].explained is None and got[3, 1].deviation == 0
    assert whitened_vectors(table.limit(0)).collect() == []
    huge = spark.createDataFrame([(i, [999_999.0 * (-1) ** i], 0) for i in range(4)], SCHEMA)
    assert {r.deviation for r in whitened_vectors(huge).collect()} == {None}
