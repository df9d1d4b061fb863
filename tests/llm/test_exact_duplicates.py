"""Exact duplicates against grouping lower-cased texts in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from feedmart.llm import exact_duplicates as ed

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(rows) -> list[tuple]:
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(LOWER)].append(i)
    out = []
    for text, ids in groups.items():
        top, sha = max(ids), hashlib.sha256(text.encode()).hexdigest()
        out += [(i, top, len(ids), i == top, sha) for i in ids]
    return sorted(out)


# Invented texts: A-Z in either case, letters that only look alike, blanks, nothing, a hot group, a long one.
TEXTS = [None, "", " ", "One", "oNE", "one ", "É", "é", "ÉA", "Éa", "éa", "İ", "i̇", "x" * 300_000, "X" * 300_000, *["Same"] * 400, *map(str, range(400))]


@pytest.mark.parametrize(("slot_bits", "filter_words"), [(32, 1 << 20), (6, 1 << 20), (32, 2)])
def test_groups_equal_plain_grouping(spark, monkeypatch, slot_bits, filter_words):
    monkeypatch.setattr(ed, "SLOT_BITS", slot_bits)
    monkeypatch.setattr(ed, "FILTER_WORDS", filter_words)
    rows = [(7 * i % 1009, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as row", "'x' as digest")
    got = sorted(tuple(r) for r in ed.exact_duplicates(docs).collect())
    assert got == brute(rows)


def test_no_rows_null_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "A"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert ed.exact_duplicates(docs.limit(0)).collect() == []
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in ed.exact_duplicates(docs).collect())
    assert got == [(0, 0, 2, False), (0, 0, 2, True), (0, 1, 3, False), (1, 1, 3, False), (1, 1, 3, True)]


def test_rows_without_an_equal_are_not_shuffled(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "cast(id as string) as text")
    hashed = docs.selectExpr("doc_id as id", "doc_id as row", "unhex(sha2(text, 256)) as digest")
    assert ed._marked(hashed).where("repeated").count() == 0
