"""Nearest vectors against all distances."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from credit_engine.llm import neighbours


def brute(rows, k=10, every=100):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], float)
    out = {}
    for i, v in rows:
        if i % every == 0:
            others = ids != i
            scores = np.sqrt(((vectors[others] - np.array(v, float)) ** 2).sum(axis=1))
            first = np.lexsort([ids[others], scores])[:k]
            out[i] = list(zip(ids[others][first].tolist(), scores[first].tolist()))
    return out


def found(df):
    out = {}
    for r in sorted(df.collect()):
        out.setdefault(r.query_id, []).append((r.id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("scale, least", [("sf0.1", 1 << 12), ("sf0.1", 100), ("sf0.01", 50)])
def test_recall(spark, data_dir, monkeypatch, scale, least):
    monkeypatch.setattr(neighbours, "LEAST_ROWS", least)
    vectors = spark.read.parquet(f"{data_dir}/../{scale}/embeddings.parquet")
    want = brute([(r.vec_id, r.embedding) for r in vectors.collect()])
    got = found(neighbours.nearest(vectors, F.col("vec_id") % 100 == 0))
    assert got.keys() == want.keys() and all(len(v) == 10 for v in got.values())
    distances = {(q, i): s for q, near in want.items() for i, s in near}
    hits = [(q, i) for q, near in got.items() for i, s in near if (q, i) in distances]
    assert all(math.isclose(s, distances[q, i], rel_tol=1e-12) for q, near in got.items() for i, s in near if (q, i) in distances)
    print(len(hits) / len(distances))
    assert len(hits) >= 0.95 * len(distances)


def test_odd_vectors(spark, monkeypatch):
    """Vectors made up for the test: copies, ties, rows without a usable vector, other lengths and clashing columns."""
    monkeypatch.setattr(neighbours, "LEAST_ROWS", 20)
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(150)] + [(200 + i, [float(i + 1), 0.0, 0.5]) for i in range(30)]
    odd = [(300, None), (400, [0.0, 0.0, 0.0]), (500, [1.0, None, 2.0]), (600, [float("nan"), 1.0, 1.0]), (700, [math.inf, 1.0, 1.0]), (800, []), (None, [1.0, 1.0, 1.0])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + rows[:1] + odd + [(900, [5.0])]], "vec_id long, embedding array<double>, id int, cell string")
    got = found(neighbours.nearest(table, F.col("vec_id") % 100 == 0))
    want = brute(rows + [(900, [5.0, 0.0, 0.0])])
    assert got.keys() == want.keys()
    assert got[0] == [(i, 0.0) for i in range(1, 11)] and got[100] == [(i, 0.0) for i in range(10)]
    assert got[200] == want[200] and got[900] == want[900]


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [3.0])], "vec_id long, embedding array<float>")
    assert found(neighbours.nearest(table, F.col("vec_id") == 0)) == {0: [(1, 2.0)]}
    assert neighbours.nearest(table.where("vec_id = 0"), F.lit(True)).count() == 0
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
