"""Class-based bigram language model (Brown and others, 1992) with exchange clustering.

A word's probability is that of its class after the class before it, times that of the word in its
class. Every word of the training texts has a class of its own choice, kept in a table of the whole
vocabulary:

1. the vocabulary: every word of the training texts with its count. The texts are then written once
   as numbers of frequent words and hashes of the others;
2. exchange clustering of the most frequent words, the core, from a table of how often they follow each
   other: each word moves to the class that predicts it best, until few words move. They start from
   classes told by the words around them;
3. every other word takes the class that fits its own neighbours best: first by those in the core,
   then by all frequent ones. A neighbour that is not frequent has no say in this, but counts in how
   often classes follow each other;
4. the scores. Counts and classes of frequent words go along to the tasks; the other words of a text
   meet the vocabulary in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from feedmart.llm import words
from feedmart.session import run_dir, saved

# At most 62: two classes and an ending share a number in ``_partly_scored``.
CLASSES = 20
# The classes, and the edge of a text.
SIDE = CLASSES + 1
# The core is settled when two turns move a smaller share of its words, or gain less (in natural
# logarithms a word).
FEW = 0.002
LEAST_GAIN = 0.0001
# The most frequent words, next to which first classes are told apart.
ANCHORS = 64
# The most frequent words, which settle first; all others then choose their class.
CORE = 1 << 11
ENDINGS = 1 << 12
# Words whose counts and classes are sent to every task: 20 bytes each.
FREQUENT = 1 << 18
# Counts that a task holds before it passes them on.
HELD = 1 << 22
VOCABULARY = ["word", "ending", "n", "at", "class"]
# The end of a text counts as a word; no word hashes to this number by more than chance.
END = np.uint64(0x5DEECE66D1234567)


@dataclass
class Lookup:
    """Frequent words in the order of their hashes, with count and rank."""

    word: np.ndarray
    count: np.ndarray
    rank: np.ndarray

    def find(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each word, and whether it is there."""
        at = np.minimum(np.searchsorted(self.word, word), len(self.word) - 1)
        return at, self.word[at] == word


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, ending and row of every word, each text followed by its end."""
    cut = words.cut(column, lower=True)
    word, n = words.hashes(cut), cut.counts()
    last = cut.data[cut.end - 1].astype(np.int64)
    other = np.where(cut.end - cut.start > 1, cut.data[np.maximum(cut.end - 2, 0)], 0).astype(np.int64)
    place = np.arange(len(word)) + cut.row
    total = len(word) + cut.rows
    out, ending = np.full(total, END), np.zeros(total, np.int64)
    out[place], ending[place] = word, (last * 61 + other) % ENDINGS
    return out, ending, np.repeat(np.arange(cut.rows), n + 1)


def vocabulary(texts: DataFrame, text: str) -> DataFrame:
    """``word`` (hash), ``ending`` and count ``n`` of every word in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def merged() -> tuple[np.ndarray, ...]:
            word, ending, n = (np.concatenate(x) for x in zip(*held, strict=True))
            distinct, first, at = np.unique(word, return_index=True, return_inverse=True)
            return distinct, ending[first], np.bincount(at, weights=n).astype(np.int64)

        for batch in batches:
            for piece in words.pieces(batch, text, 4 * words.CHUNK_BYTES):
                word, ending, _ = _tokens(piece.column(text))
                held.append((word, ending, np.ones(len(word), np.int64)))
                held = [merged()]
            if held and len(held[0][0]) > 500_000:
                yield _rows(*held.pop())
        if held:
            yield _rows(*held[0])

    parts = texts.select(text).mapInArrow(count, "word bigint, ending bigint, n bigint")
    return parts.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def _rows(word: np.ndarray, ending: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(ending), pa.array(n)], ["word", "ending", "n"])


def _frequent(vocab: DataFrame) -> Lookup:
    """The most frequent words, at most ``FREQUENT``."""
    top = vocab.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    word = top.column("word").to_numpy().view(np.uint64)
    if not len(word):
        return Lookup(np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64))
    order = np.argsort(word)
    return Lookup(word[order], top.column("n").to_numpy()[order], order)


def _lists(row: np.ndarray, rows: int, *values: np.ndarray) -> list[pa.ListArray]:
    """Values in the order of their rows as a list for each row."""
    edge = pa.array(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32))
    return [pa.ListArray.from_arrays(edge, pa.array(x)) for x in values]


def _numbered(texts: DataFrame, known: Lookup) -> DataFrame:
    """Each text as ``at``, the index of every frequent word or -1, and ``rare``, the other words."""

    def number(piece: pa.RecordBatch) -> pa.RecordBatch:
        word, _, row = _tokens(piece.column("text"))
        at, there = known.find(word)
        (numbers,) = _lists(row, piece.num_rows, np.where(there, at, -1).astype(np.int32))
        (rare,) = _lists(row[~there], piece.num_rows, word[~there].view(np.int64))
        return pa.RecordBatch.from_arrays([numbers, rare], ["at", "rare"])

    return words.map_texts(texts.select("text"), "text", "at array<int>, rare array<bigint>", number)


def _beside(batch: pa.RecordBatch, groups: np.ndarray, edge: int) -> tuple[np.ndarray, ...]:
    """Index of each word of numbered texts, and the groups before and after it; -1 is unknown."""
    at, length = batch.column("at").flatten().to_numpy(), pc.list_value_length(batch.column("at")).to_numpy()
    own = np.where(at >= 0, groups[at], -1)
    last = np.cumsum(length) - 1
    before, after = np.r_[edge, own[:-1]][: len(own)], np.r_[own[1:], edge][: len(own)]
    before[last - length + 1], after[last] = edge, edge
    return at, before, after


def _core_pairs(numbered: DataFrame, known: Lookup) -> tuple[np.ndarray, np.ndarray]:
    """How often each word stands before and after each of the core's, by rank.

    Two more columns count words outside the core and the edges of texts. ``CORE`` bounds the table.
    """
    core = min(CORE, len(known.word))
    width, ranks = core + 2, np.minimum(known.rank, core)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(core * width, np.int64)
        for batch in batches:
            at, before, _ = _beside(batch, ranks, core + 1)
            own = np.where(at >= 0, ranks[at], core)
            inside = own < core
            place = own[inside] * width + np.where(before < 0, core, before)[inside]
            cell, n = np.unique(place, return_counts=True)
            total[cell] += n
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), pa.array(total[cell])], ["cell", "n"])

    summed = numbered.mapInArrow(count, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    before = np.zeros(core * width)
    before[summed.column("cell").to_numpy()] = summed.column("n").to_numpy()
    before = before.reshape(core, width)
    after = np.zeros_like(before)
    after[:, :core] = before[:, :core].T
    places = np.argsort(known.rank)[:core]
    last = known.word[places] == END
    after[last, core + 1] = known.count[places][last]
    after[:, core] = np.maximum(known.count[places] - after.sum(axis=1), 0)
    return before, after


def first_classes(near: np.ndarray) -> np.ndarray:
    """Group units by the frequent words around them.

    Each group starts from the unit that the groups so far describe worst; units then join the group
    that makes their neighbours most probable, and groups take on their members' neighbours.
    """
    all_ = (near.sum(axis=0) + 1) / (near.sum() + near.shape[1])
    entropy = (near * np.log(np.maximum(near, 1) / np.maximum(near.sum(axis=1, keepdims=True), 1))).sum(axis=1)
    centres = [np.log(all_)]
    fit = near @ centres[0]
    for _ in range(CLASSES - 1):
        worst = near[(entropy - fit).argmax()]
        centres.append(np.log((worst + 20 * all_) / (worst.sum() + 20)))
        fit = np.maximum(fit, near @ centres[-1])
    for _ in range(15):
        classes = (near @ np.array(centres).T).argmax(axis=1)
        held = np.zeros((CLASSES, near.shape[1]))
        np.add.at(held, classes, near)
        centres = np.log((held + 20 * all_) / (held.sum(axis=1, keepdims=True) + 20))
    return classes


def _core_classes(before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the core by exchange, from its table of pairs.

    Returns the class of each word, by rank, and how often each class stands before and after the
    words of each class.
    """
    core, anchors = len(before), min(ANCHORS, len(before))
    seen = [np.column_stack([x[:, :anchors], x[:, anchors:-1].sum(axis=1), x[:, -1]]) for x in (before, after)]
    own = first_classes(np.hstack(seen))
    rng, fits, moved = np.random.default_rng(0), [], []
    while True:
        member = np.zeros((core, CLASSES))
        member[np.arange(core), own] = 1
        near = np.hstack([part for x in (before, after) for part in (x[:, :core] @ member, x[:, -1:])])
        sums = member.T @ near
        fits.append(_fit(sums))
        if len(fits) > 2 and (sum(moved[-2:]) < FEW or fits[-1] - fits[-3] < LEAST_GAIN):
            return own, sums
        # Half of the words move in a turn, so that neighbours don't trade places.
        new = np.where(rng.random(core) < 0.5, exchange(own, near, sums), own)
        moved.append((new != own).mean())
        own = new


def _neighbours(numbered: DataFrame, known: Lookup, classes: np.ndarray) -> DataFrame:
    """``word`` and ``near`` of every word outside the core: how often each class stands before and after it.

    ``near`` holds 128 times the count plus the class, to which ``SIDE`` is added for words after.
    Counts are added up within each task before they move.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def merged() -> tuple[np.ndarray, ...]:
            key, cell, n = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.lexsort((cell, key))
            key, cell = key[order], cell[order]
            first = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (cell[1:] != cell[:-1])][: len(key)])
            return key[first], cell[first], np.add.reduceat(n[order], first) if len(first) else n

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*map(pa.array, merged())], ["word", "cell", "n"])

        for batch in batches:
            at, before, after = _beside(batch, classes, CLASSES)
            word = known.word[at].view(np.int64)
            word[at < 0] = batch.column("rare").flatten().to_numpy()
            outer = (at < 0) | (known.rank[at] >= CORE)
            for group, shift in ((before, 0), (after, SIDE)):
                own = outer & (group >= 0)
                held.append((word[own], (group[own] + shift).astype(np.int32), np.ones(own.sum(), np.int64)))
            if sum(len(x[0]) for x in held) > HELD:
                yield out()
                held.clear()
        if held:
            yield out()

    counts = numbered.mapInArrow(count, "word bigint, cell int, n bigint").groupBy("word", "cell").agg(F.sum("n").alias("n"))
    return counts.groupBy("word").agg(F.collect_list(F.col("n") * 128 + F.col("cell")).alias("near"))


def _transitions(numbered: DataFrame, known: Lookup, classes: np.ndarray, table: DataFrame) -> np.ndarray:
    """How often each class (the last is the start of a text) comes before each class.

    Pairs of frequent words are counted where they stand; a word that is not frequent first meets its
    class in a join.
    """

    def told(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        at, before, _ = _beside(batch, classes, CLASSES)
        word = known.word[at].view(np.int64)
        word[at < 0] = batch.column("rare").flatten().to_numpy()
        return word, np.r_[0, word[:-1]][: len(word)], before, np.where(at >= 0, classes[at], -1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs with at most one unknown class, whose word is given; a known pair has its class in ``own``."""
        total = np.zeros(SIDE * CLASSES, np.int64)
        for batch in batches:
            word, previous, before, own = told(batch)
            both, left, right = (before >= 0) & (own >= 0), (before < 0) & (own >= 0), (before >= 0) & (own < 0)
            total += np.bincount(before[both] * CLASSES + own[both], minlength=len(total))
            rare = np.r_[word[right], previous[left]], np.r_[before[right], own[left] + SIDE].astype(np.int32)
            yield rows(*rare, np.full(len(rare[0]), -1, np.int32), np.ones(len(rare[0]), np.int64))
        cell = np.flatnonzero(total)
        yield rows(np.zeros(len(cell), np.int64), (cell // CLASSES).astype(np.int32), (cell % CLASSES).astype(np.int32), total[cell])

    def rows(*arrays: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.array, arrays)], ["word", "cell", "own", "n"])

    def unknown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, previous, before, own = told(batch)
            both = (before < 0) & (own < 0)
            yield pa.RecordBatch.from_arrays([pa.array(previous[both]), pa.array(word[both])], ["word", "next"])

    counted = numbered.mapInArrow(count, "word bigint, cell int, own int, n bigint")
    rare = table.where("at < 0").select("word", "class")
    first = numbered.mapInArrow(unknown, "word bigint, next bigint").join(rare, "word").select(F.col("next").alias("word"), F.col("class").alias("cell"), F.lit(1).alias("n"))
    joined = counted.where("own < 0").select("word", "cell", "n").union(first).join(rare, "word")
    pairs = counted.where("own >= 0").select("cell", "own", "n").union(joined.select("cell", "class", "n"))
    summed = pairs.groupBy("cell", "own").agg(F.sum("n").alias("n")).toArrow()
    cell, own, n = (summed.column(c).to_numpy() for c in ("cell", "own", "n"))
    out = np.zeros((SIDE, CLASSES))
    before = cell < SIDE
    np.add.at(out, (np.where(before, cell, own), np.where(before, own, cell - SIDE)), n)
    return out


def exchange(classes: np.ndarray, near: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The class of each word that makes its neighbours and itself most probable.

    ``near[w, c]`` counts the words of class ``c`` before word ``w``, and from ``SIDE`` on those after
    it; the last class of each side is the edge of a text. ``sums`` has these counts for each class.
    """
    after, before = sums[:, :SIDE].T + 0.5, sums[:, SIDE:].T + 0.5
    own = near[:, :SIDE].sum(axis=1, keepdims=True)
    gain = near[:, :SIDE] @ np.log(after / after.sum(axis=1, keepdims=True)) + near[:, SIDE:] @ np.log(before / before.sum(axis=0))
    # A word's share of a class that it joins is taken of the class with the word.
    gain -= own * np.log(sums[:, :SIDE].sum(axis=1) + own * (classes[:, None] != np.arange(CLASSES)) + 1)
    return gain.argmax(axis=1)


def _chosen(table: DataFrame, sums: np.ndarray) -> DataFrame:
    """The vocabulary, where each word with ``near`` takes the class that fits its neighbours best."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 1 << 14):
                batch = whole.slice(k, 1 << 14)
                lists = batch.column("near")
                value = lists.flatten().to_numpy()
                row = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
                counts = np.zeros((batch.num_rows, 2 * SIDE))
                counts[row, value % 128] = value // 128
                old = batch.column("class").to_numpy()
                core = lists.is_null().to_numpy(zero_copy_only=False) & (old >= 0)
                new = np.where(core, old, exchange(old, counts, sums)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in VOCABULARY[:-1]), pa.array(new)], VOCABULARY)

    return table.mapInArrow(choose, "word bigint, ending bigint, n bigint, at int, class int")


def _fit(sums: np.ndarray) -> float:
    """Mean log probability of the training words under their classes, but for a constant."""
    pairs = sums[:, :SIDE]
    log = lambda x: x * np.log(np.maximum(x, 1))
    return (log(pairs).sum() - log(pairs.sum(axis=0)).sum() - log(pairs.sum(axis=1)).sum()) / max(pairs.sum(), 1)


def word_classes(texts: DataFrame, vocab: DataFrame, known: Lookup, folder: str) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Cluster the whole vocabulary.

    Returns it with a ``class`` for every word, the classes of the frequent words, and how often each
    class (the last is the start of a text) comes before each class.
    """
    numbered = saved(_numbered(texts, known), folder, "numbered")
    core, sums = _core_classes(*_core_pairs(numbered, known))
    classes = np.where(known.rank < len(core), core[np.minimum(known.rank, len(core) - 1)], -1)
    for turn in range(2):  # by core neighbours, then by all frequent ones

        def start(batches: Iterator[pa.RecordBatch], classes: np.ndarray = classes) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at, there = known.find(batch.column("word").to_numpy().view(np.uint64))
                arrays = [pa.array(np.where(there, x, -1).astype(np.int32)) for x in (at, classes[at])]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in VOCABULARY[:3]), *arrays], VOCABULARY)

        placed = vocab.select(VOCABULARY[:3]).mapInArrow(start, "word bigint, ending bigint, n bigint, at int, class int")
        table = saved(_chosen(placed.join(_neighbours(numbered, known, classes), "word", "left"), sums), folder, f"classes-{turn}")
        top = table.where("at >= 0").select("at", "class").toArrow()
        classes = classes.copy()
        classes[top.column("at").to_numpy()] = top.column("class").to_numpy()
        numbered.sparkSession.sparkContext._jvm.System.gc()
    return table, classes, _transitions(numbered, known, classes, table)


def score_texts(docs: DataFrame, train: str = "true", id: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows where the SQL condition ``train`` holds, and score every text.

    Words are compared with A-Z in lower case; every text, null and empty ones too, ends with one end
    token. Returns a row per input row: ``id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (log10 probability under add-one smoothed
    unigrams) and ``score`` (under the class model). Unknown words take the class that most words seen
    once with the same ending have, and share, in each class, the probability that words seen once
    have there (Good and Turing). Without training rows all words are unknown.
    """
    folder = run_dir(docs.sparkSession, "class-model")
    docs = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"), F.coalesce(F.expr(train), F.lit(False)).alias("train"))
    texts = docs.where("train")
    vocab = saved(vocabulary(texts, "text"), folder, "vocabulary")
    known = _frequent(vocab)
    totals = vocab.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("types")).first()

    table, classes, bigrams = word_classes(texts, vocab, known, folder)
    follow = bigrams + 1e-3
    follow = np.log10(follow / follow.sum(axis=1, keepdims=True))
    emit = _emissions(table)

    scored = saved(_partly_scored(docs, known, classes, follow, emit, totals), folder, "partly-scored")
    return _with_rare_words(scored, table, follow, emit, totals).withColumnRenamed("id", id)


@dataclass
class Emissions:
    """For each class, log10 of one count's share, and of the share of all unknown words; for each
    ending, the class of unknown words."""

    share: np.ndarray
    unknown: np.ndarray
    unseen: np.ndarray


def _emissions(table: DataFrame) -> Emissions:
    """What a class gives to each count of a word, and to words it has never seen."""
    found = table.groupBy("class", "ending").agg(F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once")).toArrow()
    own, ending = found.column("class").to_numpy(), found.column("ending").to_numpy()
    size, once = (np.bincount(own, weights=found.column(c).to_numpy(), minlength=CLASSES) for c in ("n", "once"))
    by_ending = np.zeros((ENDINGS, CLASSES))
    by_ending[ending, own] = found.column("once").to_numpy()
    # An ending that no word seen once has goes by all words seen once.
    unseen = (by_ending + once / (once.sum() + 1)).argmax(axis=1)
    unknown = np.clip((once + 0.5) / (size + 1), 1e-6, 0.5)
    return Emissions(np.log10((1 - unknown) / np.maximum(size, 1)), np.log10(unknown), unseen)


def _partly_scored(docs: DataFrame, known: Lookup, classes: np.ndarray, follow: np.ndarray, emit: Emissions, totals: Row) -> DataFrame:
    """Scores of each text without its rare words, which are listed with their place.

    The place holds the word's ending and the classes before and after it, each plus one; zero stands
    for another rare word or none.
    """
    base = np.log10(totals.tokens + totals.types + 1)

    def score(piece: pa.RecordBatch) -> pa.RecordBatch:
        word, ending, row = _tokens(piece.column("text"))
        at, there = known.find(word)
        rows, own = piece.num_rows, np.where(there, classes[at], -1)
        edge = row[1:] != row[:-1]
        before = np.where(np.r_[True, edge], CLASSES, np.r_[0, own[:-1]][: len(own)]) if len(own) else own
        after = np.where(np.r_[edge, True], -1, np.r_[own[1:], 0][: len(own)]) if len(own) else own
        count = np.where(there, known.count[at], 1)
        model = np.where(there, np.log10(np.maximum(count, 1)) + emit.share[own], 0) + np.where(there & (before >= 0), follow[before, own], 0)
        plain = np.where(there, np.log10(count + 1), 0) - base
        rare = ~there
        place = ((ending * 64 + before + 1) * 64 + after + 1)[rare].astype(np.int32)
        listed = _lists(row[rare], rows, word[rare].view(np.int64), place)
        sums = [np.bincount(row, weights=x, minlength=rows) for x in (plain, model)]
        tokens, seen = np.bincount(row, minlength=rows), np.bincount(row[there], minlength=rows)
        arrays = [piece.column("id"), piece.column("train"), pa.array(tokens), pa.array(seen), *map(pa.array, sums), *listed]
        return pa.RecordBatch.from_arrays(arrays, ["id", "train", "n_tokens", "n_known", "base_score", "score", "rare", "place"])

    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, train boolean, n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>, place array<int>"
    return words.map_texts(docs, "text", schema, score)


def _with_rare_words(scored: DataFrame, table: DataFrame, follow: np.ndarray, emit: Emissions, totals: Row) -> DataFrame:
    """Add what the rare words of each text contribute, once their counts and classes are joined."""
    scored = scored.withColumn("row", F.monotonically_increasing_id())
    rare = scored.select("row", F.posexplode(F.arrays_zip("rare", "place")).alias("k", "x")).select("row", "k", F.col("x.rare").alias("word"), F.col("x.place").alias("place"))
    rare = rare.join(table.where("at < 0").select("word", "n", "class"), "word", "left")
    found = F.struct("k", "place", F.coalesce("class", F.lit(-1)).alias("class"), F.coalesce("n", F.lit(0)).alias("n"))
    rare = rare.groupBy("row").agg(F.sort_array(F.collect_list(found)).alias("x"))
    rare = rare.select("row", *(F.col(f"x.{c}").alias(c) for c in ("place", "class", "n")))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("n")).to_numpy())
            place, own, n = (batch.column(c).flatten().to_numpy() for c in ("place", "class", "n"))
            own = np.where(own < 0, emit.unseen[place >> 12], own)
            before, after = (place >> 6 & 63) - 1, (place & 63) - 1
            before = np.where(before < 0, np.r_[0, own[:-1]][: len(own)], before)
            model = follow[before, own] + np.where(after < 0, 0, follow[own, after])
            model += np.where(n > 0, np.log10(np.maximum(n, 1)) + emit.share[own], emit.unknown[own])
            sums = [np.bincount(row, weights=x, minlength=batch.num_rows) for x in (n > 0, np.log10(n + 1), model)]
            arrays = [batch.column("row"), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])]
            yield pa.RecordBatch.from_arrays(arrays, ["row", "more_known", "more_base", "more_score"])

    sums = rare.mapInArrow(add, "row bigint, more_known bigint, more_base double, more_score double")
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return scored.join(sums, "row", "left").select(
        "id", (~F.col("train")).alias("held_out"), "n_tokens", plus("n_known", "more_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"), plus("base_score", "more_base"), plus("score", "more_score"),
    )
