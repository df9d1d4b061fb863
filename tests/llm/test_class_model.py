"""The class model: counts and base score against plain Python, proper sums, held-out gain."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from feedmart.llm import class_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows() -> list[tuple[int, str | None, bool]]:
    """Invented texts in two made-up languages whose words don't mix."""
    rng = random.Random(4)
    words = [[f"{a}{b}{e}" for a in "bdfgklm" for b in "aeiou"] for e in ("st", "ñe")]
    rows: list[tuple[int, str | None, bool]] = [(0, None, True), (1, "", False), (2, "Unseen ÉTÉ unseen", False)]
    for i in range(3, 300):
        own = words[i % 2]
        rows.append((i, " ".join(rng.choice(own)[: rng.choice((3, 4, 4))].title() for _ in range(rng.randrange(60))), i % 7 != 2))
    return rows


@pytest.mark.parametrize("frequent", [1 << 18, 20])
def test_counts_base_and_held_out_score(spark, monkeypatch, frequent):
    monkeypatch.setattr(class_model, "FREQUENT", frequent)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, use boolean, score double")
    got = {r.doc_id: r for r in class_model.score_texts(docs.repartition(3), "use").collect()}
    tokens = {i: [*WORD.findall((t or "").lower()), None] for i, t, _ in rows}
    count = Counter(w for i, _, use in rows if use for w in tokens[i])
    n, v = sum(count.values()), len(count)
    for i, _, use in rows:
        r = got[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (not use, len(tokens[i]), n)
        assert r.n_known == sum(count[w] > 0 for w in tokens[i])
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in tokens[i]))
    held = [got[i] for i, _, use in rows if not use]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.1 * sum(r.n_tokens for r in held)


def test_probabilities_of_one_step_sum_to_at_most_one(spark):
    texts = ["a b a b a c", "b a", "c c a"]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate([*texts, "a", "b", "c", "zz", ""])], "doc_id long, text string, use boolean")
    docs = docs.withColumn("use", docs.doc_id < 3)
    got = {r.doc_id: r.score for r in class_model.score_texts(docs, "use").collect()}
    assert sum(10 ** got[i] for i in (3, 4, 5, 6, 7)) <= 1 + 1e-9


@pytest.mark.parametrize("frequent", [1 << 18, 4500])
def test_words_beyond_the_most_frequent_have_classes_of_their_own(spark, monkeypatch, frequent):
    """Made-up texts take turns between two kinds of words; all words end alike, so only neighbours tell."""
    monkeypatch.setattr(class_model, "FREQUENT", frequent)
    rng = random.Random(2)
    kinds = [[f"{kind}{i}xx" for i in range(3000)] for kind in "pq"]
    texts = [" ".join(rng.choice(kinds[k % 2]) for k in range(40)) for _ in range(2000)]
    odd = [" ".join(rng.choice(kinds[0]) for _ in range(40)) for _ in range(50)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, *odd])], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.score / r.n_tokens for r in class_model.score_texts(docs, "doc_id < 1900").collect()}
    usual, unusual = (sum(got[i] for i in ids) / len(ids) for ids in (range(1900, 2000), range(2000, 2050)))
    assert usual > -math.log10(3000) - 0.15 and unusual < usual - 0.8


def test_no_training_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = sorted(class_model.score_texts(docs, "false").collect())
    assert [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in got] == [(1, 3, 0, 0), (2, 1, 0, 0)]
    assert class_model.score_texts(docs.limit(0)).collect() == []
