from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstar.llm import nearest
from tillstar.llm.nearest import RoundedVectors, nearest_neighbours, tile_nearest

SCHEMA = "vec_id long, embedding array<float>, block int, vector string"


def expected(rows: dict[int, list[float]], queries: list[int], k: int) -> list[tuple]:
    """Compare each query with every vector."""
    out = []
    for q in queries:
        a = np.array(rows[q], np.float64)
        scored = sorted((-float((a * np.array(v, np.float64)).sum()), i) for i, v in rows.items() if i != q and len(v) == len(a))
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_matches_comparison_with_all_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 24)).astype(np.float32)
    vectors[100:200] = vectors[7]  # a large group of copies
    vectors[200:260] = vectors[8] + rng.normal(size=(60, 24)).astype(np.float32) * 1e-6
    vectors[300:310] *= 1000
    vectors[310:320, 1:] = 0
    rows = {i * 5: v.tolist() for i, v in enumerate(vectors)}
    df = spark.createDataFrame([(i, v, 1, "") for i, v in rows.items()], SCHEMA).repartition(5)
    got = found(nearest_neighbours(df, F.col("vec_id") % 20 == 0))
    want = expected(rows, [i for i in rows if i % 20 == 0], 20)
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want], rel=1e-12, abs=1e-12)


def test_rounding_stays_within_its_bound():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(40, 64)) * rng.lognormal(0, 3, (40, 1)), rng.normal(size=(50, 64)) ** 3
    near, off = RoundedVectors(a).products(RoundedVectors(b))
    assert (np.abs(near - a @ b.T) <= off).all()
    assert off.mean() < 0.05 * np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)).mean()


def test_large_tiles_are_multiplied_in_parts(monkeypatch):
    rng = np.random.default_rng(2)
    vectors, ids = rng.normal(size=(300, 8)), np.arange(300)
    whole = tile_nearest(ids[:50], vectors[:50], ids, vectors, 5)
    monkeypatch.setattr(nearest, "_PRODUCTS", 1000)
    for a, b in zip(whole, tile_nearest(ids[:50], vectors[:50], ids, vectors, 5)):
        assert (a == b).all()


def test_vectors_that_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 2.0]), (1, [0.5, 2.0]), (2, None), (3, []), (4, [0.0, -0.0]), (5, [math.nan, 1.0]),
            (6, [math.inf, 1.0]), (7, [None, 1.0]), (None, [9.0, 9.0]), (8, [-1.0, 0.0]), (20, [1.0]), (40, [3.0]), (60, None)]
    df = spark.createDataFrame([(*r, 1, "") for r in rows], SCHEMA)
    want = [(0, 1, 1, 0.5), (0, 2, 8, -1.0), (20, 1, 40, 3.0), (40, 1, 20, 3.0)]
    assert found(nearest_neighbours(df, F.col("vec_id") % 20 == 0)) == want
    assert found(nearest_neighbours(df, F.col("vec_id") == 5)) == []
    assert found(nearest_neighbours(df.limit(0), F.col("vec_id") % 20 == 0)) == []
