"""Hard negatives equal those of a comparison of all vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rainfare.llm import negatives

SCHEMA = "vec_id bigint, label int, embedding array<double>, rank int"


def by_brute_force(rows, anchor):
    ids = np.array([i for i, _, _ in rows])
    labels = np.array([label for _, label, _ in rows])
    x = np.floor(256 * np.array([v for _, _, v in rows])).astype(int)
    out = set()
    for j in np.flatnonzero(ids % anchor == 0):
        scores = x @ x[j]
        order = np.lexsort([ids, -scores])
        for p in [k for k in order if labels[k] == labels[j] and k != j][:5]:
            window = [k for k in order if labels[k] != labels[j] and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]]
            out |= {(ids[j], ids[p], r, ids[k], scores[p], scores[k]) for r, k in enumerate(window[:3], 1)}
    return out


@pytest.mark.parametrize("centres, spread, labels", [(1, 1.0, 4), (12, 0.1, 3), (3, 0.0, 2), (5, 0.3, 150)])
def test_equal_to_all_pairs(spark, monkeypatch, centres, spread, labels):
    """Loose, clustered and equal vectors, in blocks so small that several meet."""
    for name, size in (("BLOCK", 60), ("ANCHORS", 20), ("TILE", 8)):
        monkeypatch.setattr(negatives, name, size)
    rng = np.random.default_rng(centres)
    x = rng.normal(size=(centres, 6))[rng.integers(centres, size=400)] + spread * rng.normal(size=(400, 6))
    rows = [(int(i), int(rng.integers(labels)), v.tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame([(*row, 0) for row in rows], SCHEMA)
    got = [tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 7 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == by_brute_force(rows, 7)


def test_bounds_hold_and_rule_tiles_out():
    import pyarrow as pa

    rng = np.random.default_rng(0)
    x = np.floor(1000 * (rng.normal(size=(10, 5))[np.arange(500) // 50] + 0.05 * rng.normal(size=(500, 5)))).astype(np.int32)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    angles = np.arccos(np.clip(unit @ unit[::50].T, -1, 1))
    table = pa.table(
        {
            "vec_id": np.arange(500), "label": np.arange(500) // 50,
            "vector": [v.tobytes() for v in x], "angles": [v.tobytes() for v in angles],
        }
    )
    tiles = negatives.Tiles(table)
    least, most = tiles.bounds(angles, np.linalg.norm(x.astype(float), axis=1))
    scores = tiles.scores(x.astype(float), np.ones_like(least, bool))
    assert (np.minimum.reduceat(scores, tiles.starts, axis=1) >= least).all()
    assert (np.maximum.reduceat(scores, tiles.starts, axis=1) <= most).all()
    assert (most < scores.max(1, keepdims=True)).mean() > 0.5


def test_odd_rows_take_no_part(spark):
    """Only the first three rows can meet; one of them is stored twice."""
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.75, 0.0]), (2, 2, [0.75, 0.0])]
    rows += [(3, None, [0.8, 0.0]), (4, 2, None), (5, 2, [0.8, None]), (6, 2, [float("nan"), 0.0]), (None, 2, [0.8, 0.0])]
    rows += [(7, 2, [0.8]), (8, 2, []), (9, 2, [0.0, 0.0])]
    table = spark.createDataFrame([(*row, 0) for row in rows], SCHEMA)
    got = [tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") == 0).collect()]
    assert got == [(0, 1, 1, 2, 256 * 256, 256 * 192)]
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") == 0).collect() == []
