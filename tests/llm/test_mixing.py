"""Mixing of sources against targets worked out by hand or by plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from feedmart.llm import mixing


def targets(size: dict, weight: dict, budget: float, most: int) -> dict:
    """Share the budget by weight; cap what exceeds the limit and share the excess again."""
    capped: dict = {}
    while True:
        free = [s for s in size if s not in capped]
        level = (budget - sum(capped.values())) / max(1, sum(weight[s] for s in free))
        over = [s for s in free if weight[s] * level > most * size[s]]
        if not over:
            return capped | {s: weight[s] * level for s in free}
        capped |= {s: most * size[s] for s in over}


@pytest.mark.parametrize("slice_rows", [5_000, 7])
def test_sources_come_near_their_targets(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(mixing, "SLICE_ROWS", slice_rows)
    rng = random.Random(3)
    rows = [(i, rng.choice(["hot"] * 20 + ["b", "c", "tiny", None, ""]), rng.choice([0, 1, 5, 40, 300])) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(5)
    weight = {"hot": 1, "b": 2, "c": 3, "tiny": 9, None: 1, "": 2}
    plan = mixing.plan_mix(docs, spark.createDataFrame(list(weight.items()), "source string, weight int")).collect()
    size, taken = defaultdict(int), defaultdict(int)
    for _, s, n in rows:
        size[s] += n
    expected = targets(size, weight, sum(size.values()), 3)
    assert sorted(r.doc_id for r in plan) == list(range(2000))
    for r in plan:
        assert 0 <= r.copies <= 3 and r.source_size == size[r.source]
        assert r.target == pytest.approx(expected[r.source])
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - expected[s]) <= 150 for s in size)
    again = mixing.plan_mix(docs.repartition(2), spark.createDataFrame(list(weight.items()), "source string, weight int"))
    assert sorted(again.collect()) == sorted(plan)


def test_the_mix_keeps_sources_in_step(spark):
    rows = [(i, "a" if i % 2 else "b", 10, "text") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, copies string")
    plan = mixing.plan_mix(docs.drop("copies"), spark.createDataFrame([("a", 1), ("b", 3)], "source string, weight int"))
    order = [r.source for r in mixing.mixed(docs, plan).collect()]
    assert len(order) == 400 and all(abs(order[:n].count("a") - n / 4) <= 2 for n in range(1, 401))


def test_empty_tables_and_empty_documents(spark):
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    docs = spark.createDataFrame([(1, "a", None), (None, "a", 5), (2, "other", 5)], "doc_id long, source string, size long")
    assert [(r.doc_id, r.copies) for r in mixing.plan_mix(docs.where("size is null"), weights).collect()] == [(1, 1)]
    assert mixing.plan_mix(docs.limit(0), weights).collect() == []
