"""Nearest neighbours against comparing all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from feedmart.llm import neighbours


def exact(rows: list[tuple[int, list[float]]], k: int, asked) -> dict[int, list[tuple[float, int]]]:
    points = np.array([v for _, v in rows])
    out = {}
    for i, v in rows:
        if asked(i):
            near = np.sqrt(np.square(points - np.array(v)).sum(axis=1))
            out[i] = sorted((d, j) for d, (j, _) in zip(near.tolist(), rows, strict=True) if j != i)[:k]
    return out


def test_recall_with_clusters_copies_and_small_slices(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SLICE", 300)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(30, 16)) * 2
    points = centres[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 16))
    points[:600] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(vectors, "id % 50 = 0", sample=1500).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    wanted = exact(rows, 10, lambda i: i % 50 == 0)
    assert found.keys() == wanted.keys() and all(len(x) == 10 for x in found.values())
    assert found[0] == [(0.0, i) for i in range(1, 11)]
    hits = sum(len({i for _, i in found[q]} & {i for _, i in wanted[q]}) for q in wanted)
    assert hits >= 0.95 * 10 * len(wanted)
    assert all(s == pytest.approx(math.dist(points[q], points[i])) for q in found for s, i in found[q])


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [1.0]), (None, [1.0, 1.0]), (1, [1.0, 1.0])]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, vector string, part int")
    got = neighbours.nearest_neighbours(vectors, "true").collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == [(0, 1, 1, 1.0), (1, 1, 0, 1.0)]
    assert neighbours.nearest_neighbours(vectors.limit(0), "true").collect() == []


def test_small_parts_are_followed_by_the_next(spark):
    points = np.random.default_rng(8).normal(size=(600, 4)) + np.repeat([[0], [30]], 300, axis=0)
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, "id in (0, 599)", k=400, routed=0.01).groupBy("query_id").count().collect()
    assert {tuple(r) for r in got} == {(0, 400), (599, 400)}
