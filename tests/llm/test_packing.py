"""Packing: exact round trip of the tokens, valid places, and close to the fewest sequences."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from feedmart.llm import packing


def tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts() -> list[str | None]:
    """Invented texts with odd white space, marks and control characters."""
    rng = random.Random(9)
    parts = ["The", "don't", "ñandú", "é", "́", "12a", "<|endoftext|>", "x<|endoftext|>y", "\t", "\n", "  ", " ", "\x1c", "\x85", "ΟΔΟΣ", "😀", "a.b"]
    texts: list[str | None] = [None, "", " ", "word " * 900]
    return texts + [" ".join(rng.choice(parts) for _ in range(rng.randrange(400))) for _ in range(60)]


def test_tokens_come_back_whole_and_places_are_valid(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "BLOCK_PIECES", 25)
    texts, size = made_up_texts(), 256
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    packed = packing.pack(packing.token_pieces(docs.repartition(3), tokenizer_path(), size), size).collect()
    plain = Tokenizer.from_file(tokenizer_path())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(texts):
        rows = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in rows] == list(range(len(rows))) and all(r.start == size * r.piece for r in rows)
        assert all(r.length == size for r in rows[:-1])
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in rows), "<u4").tolist()
        assert ids == [*plain.encode(t or "", add_special_tokens=False).ids, 0]
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    assert len(by_sequence) <= 1.1 * sum(r.length for r in packed) / size + 3


def test_crossover_keeps_packings_valid_and_evolution_never_loses():
    rng = np.random.default_rng(2)
    sizes = -np.sort(-rng.integers(1, 100, 500))
    first = np.array(packing.best_fit(sizes.tolist(), [], 100))
    order, other = rng.permutation(500), np.empty(500, int)
    other[order] = packing.best_fit(sizes[order].tolist(), [], 100)
    for _ in range(20):
        other = packing.crossover(first, other, sizes, 100, rng)
        fill = np.bincount(other, weights=sizes)
        assert fill.max() <= 100 and fill.min() > 0
    best = packing.evolve(sizes, [first], 100, 5)
    assert packing.fitness(best, sizes) >= packing.fitness(first, sizes)


def test_repeated_rows_and_no_rows(spark):
    pieces = spark.createDataFrame([("a", 40)] * 5 + [("b", 100)], "item string, length int")
    rows = packing.pack(pieces, 100).collect()
    assert len(rows) == 6 and len({r.sequence_id for r in rows}) == 4 and len({(r.sequence_id, r.offset) for r in rows}) == 6
    assert packing.pack(pieces.limit(0), 100).collect() == []
