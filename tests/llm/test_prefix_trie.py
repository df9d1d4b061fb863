"""The prefix trie against one built from whole turns in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from feedmart.llm.prefix_trie import prefix_trie


def brute(turns, silent=()) -> list[tuple]:
    said = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(said[c])] for c in {*said, *silent}}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
    children = defaultdict(int)
    leaves, spared = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            spared[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        parent = min(members[node[:-1]]) if node else -1
        out.append((min(convs), len(node), parent, len(convs), children[node], leaves[node], spared[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def got(df) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def made_up_turns(seed: int) -> list[tuple]:
    """Invented chats: beginnings shared by few or many, whole copies, nulls, a long one."""
    rng = random.Random(seed)
    turns = []
    for conv in range(300):
        if rng.random() < 0.4:
            texts = ["be kind", "hello", "hello"][: rng.randrange(4)]
        else:
            texts = [rng.choice(["a", "é", "b b", None, ""]) for _ in range(rng.randrange(6))]
        texts += [f"own {conv}"] * rng.choice((0, 0, 1, 3))
        turns += [(conv * 3 - 50, None if k == 0 else k, rng.choice(["user", None]) if k == 4 else "user", t) for k, t in enumerate(texts)]
    turns += [(5000, k, "user", str(k % 7)) for k in range(3000)] + [(5001, k, "user", str(k % 7)) for k in range(2990)]
    rng.shuffle(turns)
    return turns


@pytest.mark.parametrize("cell_bits", [26, 16, 4])
def test_nodes_equal_plain_trie(spark, cell_bits):
    turns = [t for t in made_up_turns(cell_bits) if t[0] < 5000 or t[1] < 40]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as a", "2 as depth")
    silent = spark.createDataFrame([(-900,), (9000,), (turns[0][0],)], "conv_id long")
    assert got(prefix_trie(df, silent, cell_bits)) == brute(turns, (-900, 9000))


def test_long_conversations(spark):
    turns = [(c, k, "user", str(k % 7)) for c, n in ((1, 700), (2, 690)) for k in range(n)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    assert got(prefix_trie(df)) == brute(turns)


def test_nothing_silence_and_repeated_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    none = spark.createDataFrame([(None, 1, "user", "x")], schema)
    assert prefix_trie(none).collect() == []
    silent = spark.createDataFrame([(4,), (12,)], "conv_id long")
    assert got(prefix_trie(none, silent)) == brute([], (4, 12))
    twice = [(1, 1, "user", "x"), (1, 1, "user", "x"), (2, None, None, None)]
    assert got(prefix_trie(spark.createDataFrame(twice, schema))) == brute(twice)
