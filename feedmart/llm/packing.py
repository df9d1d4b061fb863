"""Packing of tokenized documents into sequences by a grouping genetic algorithm.

Documents are cut into pieces of at most one sequence. Whole sequences need no packing. The other
pieces are dealt into blocks of bounded size, and every block is packed on its own by several
islands. An island keeps a few packings and improves them: a crossover takes whole well-filled
sequences from one packing into another, dissolves the sequences that held the same pieces, and
places what was displaced by best fit (Falkenauer, 1996). Between epochs every island gets the best
packing of its neighbour. A block's best packing wins.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm import words
from feedmart.session import run_dir, saved

BLOCK_PIECES = 20_000
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 8
POPULATION = 4
# Words whose ids a worker remembers: about 200 bytes each.
KNOWN_WORDS = 1_000_000


@lru_cache(maxsize=1)
def _tokenizer(spec: str):
    # A task has one core; threads of the tokenizer would only get in each other's way.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(spec), {}


def pack_ids(*ids: int) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode(texts: list[str], spec: str) -> list[bytes]:
    """Ids of each text as little-endian 32-bit numbers.

    Works for tokenizers that never join what white space separates: each word is encoded once and
    then looked up.
    """
    tokenizer, known = _tokenizer(spec)
    split = [t.replace("\n", " ").split(" ") for t in texts]
    new = list({w for s in split for w in s}.difference(known))
    ids = (pack_ids(*e.ids) for e in tokenizer.encode_batch_fast(new, add_special_tokens=False))
    own = dict(zip(new, ids, strict=True))
    if len(known) < KNOWN_WORDS:
        known.update(own)
        own = known
    else:
        own = own | {w: known[w] for s in split for w in s if w in known}
    return [b"".join(map(own.__getitem__, s)) for s in split]


def token_pieces(
    docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 0, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenize whole texts and cut them into pieces of at most ``size`` tokens.

    ``tokenizer`` is the path of a tokenizer file that splits at white space. Every text, null and
    empty ones too, ends with the id ``end``. Returns for each piece: the document's id, ``piece``
    (from 0), ``start`` (tokens of the document before it), ``length`` and ``ids`` (little-endian
    unsigned 32-bit numbers).
    """
    spec = Path(tokenizer).read_text(encoding="utf-8")
    docs = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    last = pack_ids(end)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").fill_null("").to_pylist()
        encoded = [x + last for x in _encode(texts, spec)]
        count = np.array([-(-len(x) // (4 * size)) for x in encoded])
        row = np.repeat(np.arange(len(encoded)), count)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        ids = [encoded[r][4 * size * p : 4 * size * (p + 1)] for r, p in zip(row.tolist(), piece.tolist(), strict=True)]
        return pa.RecordBatch.from_arrays(
            [
                batch.column("id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(piece.astype(np.int64) * size),
                pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
            ],
            ["id", "piece", "start", "length", "ids"],
        )

    kind = docs.schema["id"].dataType.simpleString()
    pieces = words.map_texts(docs, "text", f"id {kind}, piece int, start bigint, length bigint, ids binary", cut)
    return pieces.withColumnRenamed("id", id)


def best_fit(sizes: list[int], room: list[int], capacity: int) -> list[int]:
    """Put each size, in turn, where the least room is left; number the bins, new ones from the end.

    ``room`` is the room left in the bins there are.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_ = 0
    for b, r in enumerate(room):
        by_room[r].append(b)
        open_ |= 1 << r
    bins, out = len(room), []
    for n in sizes:
        fits = open_ >> n
        if fits:
            r = n + (fits & -fits).bit_length() - 1
            b = by_room[r].pop()
            if not by_room[r]:
                open_ ^= 1 << r
        else:
            r, b, bins = capacity, bins, bins + 1
        by_room[r - n].append(b)
        open_ |= 1 << (r - n)
        out.append(b)
    return out


def _numbered(bins: np.ndarray) -> np.ndarray:
    return np.unique(bins, return_inverse=True)[1]


def fitness(bins: np.ndarray, sizes: np.ndarray) -> tuple[int, float]:
    """Fewer bins are better; among equals, full bins beside empty ones."""
    fill = np.bincount(bins, weights=sizes)
    return -len(fill), float(np.square(fill).sum())


def crossover(into: np.ndarray, source: np.ndarray, sizes: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """Inject well-filled bins of ``source``, drop the bins they touch, and best-fit what those held."""
    fill = np.bincount(source, weights=sizes)
    chosen = (fill >= np.quantile(fill, 0.5)) & (rng.random(len(fill)) < 0.15)
    injected = chosen[source]
    old = np.bincount(into, weights=sizes)
    broken = old <= np.quantile(old, 0.02)
    broken[into[injected]] = True
    loose = np.flatnonzero(broken[into] & ~injected)
    out = np.where(injected, source + len(old), into)
    stay = np.ones(len(out), bool)
    stay[loose] = False
    out[stay] = _numbered(out[stay])
    room = capacity - np.bincount(out[stay], weights=sizes[stay]).astype(int)
    loose = loose[np.argsort(-sizes[loose], kind="stable")]
    out[loose] = best_fit(sizes[loose].tolist(), room.tolist(), capacity)
    return out


def evolve(sizes: np.ndarray, elites: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """One island's epoch: start from the elites and best-fit packings, and return the best found."""
    rng = np.random.default_rng(seed)
    group, least = list(elites), -(-int(sizes.sum()) // capacity)
    while len(group) < POPULATION:
        if group and group[-1].max(initial=-1) + 1 <= least:
            return group[-1]
        noise = rng.normal(0, 0.02 * capacity * len(group), len(sizes)) if group or seed % ISLANDS else 0
        order = np.argsort(-(sizes + noise), kind="stable")
        bins = np.empty(len(sizes), np.int64)
        bins[order] = best_fit(sizes[order].tolist(), [], capacity)
        group.append(bins)
    group.sort(key=lambda b: fitness(b, sizes), reverse=True)
    for _ in range(GENERATIONS):
        if group[0].max(initial=-1) + 1 <= least:
            break
        a, b = rng.choice(len(group), 2, replace=False)
        child = crossover(group[a], group[b], sizes, capacity, rng)
        group = sorted([*group, child], key=lambda x: fitness(x, sizes), reverse=True)[:POPULATION]
    return group[0]


def pack(pieces: DataFrame, size: int = 2048, length: str = "length") -> DataFrame:
    """Pack pieces of 1 to ``size`` tokens into as few sequences of at most ``size`` as it can.

    Returns all columns of ``pieces`` with ``sequence_id`` and ``offset``, the piece's place in its
    sequence. Pieces of a sequence follow each other without gaps. Other columns are carried along,
    so long ones are better joined to the result.
    """
    folder = run_dir(pieces.sparkSession, "packing")
    rows = saved(pieces.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("item"), F.col(length).alias("size")), folder, "pieces")
    parts = -(-rows.where(F.col("size") < size).count() // BLOCK_PIECES) or 1
    item = F.struct((-F.col("size")).alias("less"), "row", "item")
    blocks = rows.where(F.col("size") < size).groupBy(F.pmod(F.xxhash64("row"), F.lit(parts)).alias("block"))
    blocks = saved(blocks.agg(F.array_sort(F.collect_list(item)).alias("items")), folder, "blocks")

    packings = saved(_islands(blocks, size), folder, "packings")
    best = packings.groupBy("block").agg(F.max_by("bins", F.struct("bins_less", "squares", "island")).alias("bins"))
    placed = blocks.join(best, "block").select("block", F.posexplode("items").alias("at", "x"), "bins")
    placed = placed.select(F.struct("block", F.get("bins", "at").alias("bin")).alias("place"), "x.item", "x.row", (-F.col("x.less")).alias("size"))
    before = Window.partitionBy("place").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
    # Sequences of a block are numbered from the block's own range; full pieces take odd numbers.
    number = 2 * (F.col("place.block") * BLOCK_PIECES * 4 + F.col("place.bin"))
    whole = rows.where(F.col("size") >= size).select("item.*", (2 * F.col("row") + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.select("item.*", number.cast("long").alias("sequence_id"), F.col("offset").cast("long")).unionByName(whole)


def _islands(blocks: DataFrame, capacity: int) -> DataFrame:
    """Packings of every block by every island after all epochs."""
    folder = run_dir(blocks.sparkSession, "islands")
    sizes = blocks.select("block", F.transform("items", lambda x: (-x.less).cast("int")).alias("sizes"))
    tasks = sizes.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
    found = None
    for epoch in range(EPOCHS):
        schema = "block bigint, island int, bins array<int>, bins_less bigint, squares double"
        if found is None:
            given = tasks.withColumn("elites", F.expr("cast(array() as array<array<int>>)"))
        else:
            own = found.select("block", "island", F.col("bins").alias("own"))
            guest = found.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("bins").alias("guest"))
            elites = own.join(guest, ["block", "island"]).select("block", "island", F.array("own", "guest").alias("elites"))
            given = tasks.join(elites, ["block", "island"])

        def improve(frames, epoch=epoch):
            for frame in frames:
                for block, island, sizes, elites in frame[["block", "island", "sizes", "elites"]].itertuples(index=False):
                    sizes = np.asarray(sizes, np.int64)
                    start = [np.asarray(e, np.int64) for e in elites]
                    bins = evolve(sizes, start, capacity, (int(block) * EPOCHS + epoch) * ISLANDS + island)
                    less, squares = fitness(bins, sizes)
                    yield pd.DataFrame({"block": [block], "island": [island], "bins": [bins.astype(np.int32)], "bins_less": [less], "squares": [squares]})

        spread = given.repartition(F.col("block"), F.col("island"))
        found = saved(spread.mapInPandas(improve, schema), folder, f"epoch-{epoch}")
    return found
