"""Nearest neighbours against brute force, with hot vectors, ties and rows that take no part."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, part int, score string"


def brute_force(rows, k):
    usable = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    ids, x = np.array([i for i, _ in usable]), np.stack([v for _, v in usable])
    norm = np.sqrt((x * x).sum(axis=1))
    out = {}
    for i in ids[ids % 50 == 0]:
        q = x[ids == i][0]
        score = (x * q).sum(axis=1) / (norm * np.sqrt((q * q).sum()))
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
        out[int(i)] = [(int(ids[j]), score[j]) for j in order]
    return out


def found(spark, rows, k=5, **how):
    frame = spark.createDataFrame([(i, v, None, "x") for i, v in rows], SCHEMA)
    out = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 50 == 0, k, **how).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(out.setdefault(r["query_id"], [])) + 1
        out[r["query_id"]].append((r["vec_id"], r["score"]))
    return out


def test_small_tables_are_exact(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(60)]
    rows += [(1000, None), (1050, [0.0] * 8), (1100, [float("nan")] + [1.0] * 7), (1150, [None] + [1.0] * 7), (1200, [float("inf")] * 8), (None, [1.0] * 8)]
    expected, got = brute_force(rows, 5), found(spark, rows)
    assert got.keys() == expected.keys()
    for q in expected:
        assert [i for i, _ in got[q]] == [i for i, _ in expected[q]]
        assert np.allclose([s for _, s in got[q]], [s for _, s in expected[q]], rtol=0, atol=1e-14)


def test_few_and_no_vectors(spark):
    assert found(spark, [(0, [1.0, 0.0]), (7, [1.0, 1.0]), (9, [0.0, -1.0])]) == {0: [(7, pytest.approx(0.5**0.5)), (9, 0.0)]}
    assert found(spark, [(0, [1.0, 0.0])]) == {} and found(spark, [(0, None)]) == {}


def test_recall_in_learned_parts_with_a_frequent_vector(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 500)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 30)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16)) * 3
    x = (centres[rng.integers(0, 60, 6000)] + rng.normal(size=(6000, 16))).astype(np.float32)
    x[rng.random(6000) < 0.33] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    expected, got = brute_force(rows, 5), found(spark, rows)
    hits = [len({i for i, _ in got[q]} & {i for i, _ in near}) for q, near in expected.items()]
    assert got.keys() == expected.keys() and all(len(v) == 5 for v in got.values())
    assert np.mean(hits) / 5 >= 0.93


def test_clustered_vectors_need_few_parts():
    rng = np.random.default_rng(2)
    x = np.repeat(rng.normal(size=(40, 16)) * 5, 60, axis=0) + rng.normal(size=(2400, 16))
    router = neighbours.learn_router(neighbours._unit(x), 20)
    sizes = np.bincount(router.odds(neighbours._unit(x)).argmax(axis=1), minlength=20)
    assert router.visits <= 6 and sizes.max() < 5 * sizes.mean()
