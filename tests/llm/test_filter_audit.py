"""Filter interactions against running every order over all rows in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np

from feedmart.llm.filter_audit import basic_failures, filter_interactions, union_sizes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(rows, filters: str) -> dict:
    """rows: (part, failed filters, good, toxic)."""
    parts = defaultdict(list)
    for part, *row in rows:
        parts[part or ""].append(row)
    out, total = {}, Counter()
    for part, docs in parts.items():
        for order in map("".join, permutations(filters)):
            left = docs
            for step, f in enumerate(order, start=1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                failing = sum(f in d[0] for d in docs)
                total[part, f] += len(gone)
                out[part, order, step] = [len(left), len(gone), failing - len(gone), sum(d[0] == f for d in docs), sum(d[1] for d in gone), sum(d[2] for d in gone)]
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def as_dict(df) -> dict:
    rows = [tuple(r) for r in df.collect()]
    found = {r[:3]: r[3:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_all_orders_equal_running_them(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, "", "hot", "hot", "hot", "b"]), "".join(f for f in "XYZ" if rng.random() < 0.3), rng.random() < 0.3, rng.random() < 0.1) for _ in range(15_000)]
    rows.append(("clean", "", True, False))
    df = spark.createDataFrame([(p, *(f in x for f in "XYZ"), g or None, t, 1) for p, x, g, t in rows], "part string, X boolean, Y boolean, Z boolean, good boolean, toxic boolean, row int")
    got = filter_interactions(df, "XYZ", ["good", "toxic"], separator="")
    assert got.columns[-3:] == ["good_lost", "toxic_lost", "shapley"]
    assert as_dict(got) == brute(rows, "XYZ")
    assert filter_interactions(df.limit(0), "XYZ").collect() == []


def test_union_sizes():
    lists = [np.array(x, np.int64) for x in ([1, 5, 9], [], [1, 2, 3, 4, 5, 6], [10])]
    for subset, size in enumerate(union_sizes(lists)):
        assert size == len(set().union(*(x.tolist() for i, x in enumerate(lists) if subset >> i & 1)))


def test_basic_failures_equal_plain_rules(spark):
    rng = random.Random(5)
    # Invented texts: short and long ones, capitals, symbols, repeated words, other letters, copies.
    texts = [None, "", " \n", "É" * 60, "word " * 49, "word " * 50, "a|b"]
    for _ in range(200):
        word = lambda: rng.choice(["a", "Bb", "é", "CC", "x$", "long"]) + str(rng.randrange(rng.choice((3, 300))))
        texts.append(rng.choice([" ", "\n", "  "]).join(word() for _ in range(rng.choice((3, 49, 50, 90)))))
    rows = list(enumerate(texts + texts[::3] + texts[:40]))
    rng.shuffle(rows)
    first = {}
    for i, t in sorted(rows):
        first.setdefault(t or "", i)
    want = {}
    for i, t in rows:
        t = t or ""
        w = WORD.findall(t)
        fails = [len(w) < 50, 100 * len(set(w)) < 65 * len(w), 100 * len(re.findall("[A-Z]", t)) > 5 * len(t), bool(re.search(r"[#$%&*|]", t)), first[t] < i]
        want[i] = (*fails, i % 4 == 1, i % 4 == 2)
    docs = spark.createDataFrame([(i, t, None if i % 2 else "s") for i, t in rows], "doc_id long, text string, source string").selectExpr("*", "1 as part", "2 as id")
    labels = spark.createDataFrame([(i, int(i % 4 == 1), int(i % 4 == 2)) for i, _ in rows if i % 4] + [(1, 1, None), (99999, 1, 1)], "doc_id long, quality int, toxic int")
    got = basic_failures(docs, labels)
    assert {r.id: tuple(bool(r[c]) for c in (*"ABCDE", "good", "toxic")) for r in got.collect()} == want
    assert got.where("part = 's'").count() == sum(i % 2 == 0 for i, _ in rows)
