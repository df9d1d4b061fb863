"""Near-duplicate groups against comparing every pair of documents."""

from __future__ import annotations

import random
import re

import pytest

from feedmart.llm import near_duplicates as nd

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def shingle_set(text: str | None, size: int) -> set:
    w = WORD.findall(lower(text or ""))
    return {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())


def brute(rows, size: int, percent: int) -> dict:
    sets = {i: shingle_set(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def made_up_documents(seed: int) -> list[tuple[int, str | None]]:
    """Invented texts: originals, edited copies and copies of copies, short, blank and null ones."""
    rng = random.Random(seed)
    word = lambda: rng.choice("ab cd ef gh ij kl mn op qr st uv wx yz é ñandú ß".split()) + str(rng.randrange(60))
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "one two", "ONE\ttwo", " ", "é"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice((5, 40, 90, 200)))]
        family = [base]
        for _ in range(rng.choice((1, 4, 45))):
            copy = list(rng.choice(family[:6]))
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = word()
            family.append(copy)
        texts += [" ".join(x).title() if rng.random() < 0.2 else "\n".join(x) for x in family]
    rng.shuffle(texts)
    return list(enumerate(texts, start=3))


@pytest.mark.parametrize(("size", "percent", "small"), [(3, 85, 32), (5, 80, 2)])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, size, percent, small):
    monkeypatch.setattr(nd, "SMALL_BUCKET", small)
    rows = made_up_documents(size)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as id", "1 as size", "doc_id as n_shingles0")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(docs, shingle=size, percent=percent).collect()}
    assert got == brute(rows, size, percent)


def test_no_rows_null_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "A B C D")], "doc_id long, text string")
    assert nd.near_duplicates(docs.limit(0)).collect() == []
    got = sorted(tuple(r) for r in nd.near_duplicates(docs).collect())
    assert got == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False)]


def test_text_filter_holds_no_wanted_id_back(spark, monkeypatch):
    docs = spark.range(3000).selectExpr("id", "cast(id as string) as text")
    wanted = spark.range(0, 3000, 7)
    passed = nd._probably_in(docs, wanted)
    assert wanted.join(passed, "id", "left_anti").isEmpty()
    assert passed.columns == docs.columns and passed.count() < 450
    monkeypatch.setattr(nd, "FILTER_SLOTS", 2)
    assert wanted.join(nd._probably_in(docs, wanted), "id", "left_anti").isEmpty()
