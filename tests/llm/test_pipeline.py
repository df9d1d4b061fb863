"""The corpus pipeline on made-up documents with one case for every stage."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents() -> list[tuple]:
    """Invented prose from four sources, with copies, junk, a made-up secret, nulls and a repeated row."""
    rng = random.Random(12)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    texts = [prose(rng.randrange(60, 300)) for _ in range(60)]
    texts[1] = texts[0] + " end"  # a near copy
    texts[2] = "spam " * 80  # repeats itself
    texts[3] = None
    texts[4] = "too short"
    texts[5] += ' api_key = "Zk39qLmQw8tR4vq9"'
    rows = [(i, t, "en", [None, "a", "b", "c"][i % 4], len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[8]]


def test_every_stage_takes_effect_and_keeps_the_columns(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.createDataFrame(made_up_documents(), COLUMNS)
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").persist()
        seen[name] = docs.collect()
        if name != "packing":
            assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    ids = {name: sorted(r.doc_id for r in rows) for name, rows in seen.items()}
    assert set(range(60)) - set(ids["quality rules"]) == {2, 3, 4}
    assert ids["near duplicates"] == sorted(set(range(60)) - {1, 2, 3, 4})
    assert ids["secrets"] == ids["near duplicates"]
    masked = next(r for r in seen["secrets"] if r.doc_id == 5)
    assert "Zk39" not in masked.text and "[secret]" in masked.text and masked.n_chars == len(masked.text)
    assert {r.doc_id for r in seen["mix"]} <= set(ids["secrets"])
    words = lambda stage: sum(len(r.text.split()) for r in seen[stage])
    assert abs(words("mix") - words("secrets")) < 700
    tokens = sum(r.length for r in seen["packing"])
    assert tokens == sum(len(np.frombuffer(bytes(r.ids), "<u4")) for r in seen["packing"])
    assert len({r.sequence_id for r in seen["packing"]}) <= tokens / 2048 * 1.1 + 1


def test_no_documents(spark):
    docs = spark.createDataFrame([], COLUMNS)
    for name, stage in corpus_pipeline.STAGES:
        if name == "packing" and "TOKENIZER_DIR" not in os.environ:
            break
        docs = stage(spark, docs, "")
        assert docs.collect() == []


def test_missing_and_repeated_ids_lose_no_text(spark):
    # Made-up documents of two crawls that numbered theirs alike, or not at all.
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(100)) for _ in range(40)]
    rows = [(None if i % 4 == 0 else i % 10, t, "en", "a", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], rows[1]], COLUMNS)
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "").persist()
        # With one source, the mix takes every document once.
        assert sorted(r.text for r in docs.collect()) == sorted(texts if name != "quality rules" else [*texts, *texts[:2]])
