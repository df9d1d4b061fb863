"""Prefix trie of conversations: which beginnings are shared, by how many, and what sharing saves.

Every beginning of a conversation has a digest, the sum (by exclusive or) of a hash of each of its
turns with its place. Most beginnings occur once. A count-min sketch of all digests tells which:

1. Every part of the table counts its digests in the cells of a sketch of fixed size; the counts
   (none, one, more) are added up cell by cell.
2. If one of a digest's cells holds a single digest, so does the beginning occur once, and so do all
   longer ones of that conversation. These nodes are complete where they stand and never move.
3. The rest, which may be shared, is grouped exactly. A full sketch sends more rows there, never a
   wrong result.

A node's row is told by its smallest conversation, which also tells all its own longer beginnings that
no smaller conversation shares. So sums over a subtree are sums over the conversations below a node,
each with the turns up to the first node that it tells.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.session import run_dir, saved

BLOCK = 1 << 16
# Digests that one task counts before it passes its counts on.
HELD = 1 << 21

EMPTY = hashlib.sha256(b"").hexdigest()
NODE = "conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256".split(", ")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, cell_bits: int = 26) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one (the root) included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may list further
    ``conv_id`` values, which have no turns. Turns are ordered by ``turn``, null first; those with equal
    numbers in an order that depends on their content alone. A null role or text is empty. Rows
    without ``conv_id`` are left out. Without any conversation there is no node.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth`` (turns), ``parent_conv_id``
    (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the subtree),
    ``saved_tokens`` (bytes of text that a cache of all beginnings in the subtree saves) and
    ``ends_sha256`` (hash of the ids that end here, in ascending order with commas).

    The sketch has two rows of ``2 ** cell_bits`` cells; a bit for each (16 MB) goes to all workers. It
    stays sharp up to about as many turns as a row has cells.
    The turns of one conversation meet in one task, as hashes; no group of conversations does.
    """
    spark, folder = turns.sparkSession, run_dir(turns.sparkSession, "prefix-trie")
    paths = saved(_paths(turns), folder, "paths")
    ids = paths.where("depth = 1").select("conv")
    more = (turns if conversations is None else conversations).select(F.col("conv_id").cast("long").alias("conv")).where("conv is not null")
    silent = saved(more.distinct().join(ids, "conv", "left_anti"), folder, "silent")
    lowest, total = ids.union(silent).agg(F.min("conv"), F.count("*")).first()
    if not total:
        return spark.createDataFrame([], _schema())

    marked = saved(_marked(paths, _repeated_cells(paths, cell_bits), cell_bits), folder, "marked")
    heads, shared = marked.where("kind = 'head'"), marked.where("kind = 'shared'")
    groups = saved(_groups(shared), folder, "groups")
    ends = shared.where("last").select("a", "b", "conv").union(silent.select(F.lit(0).cast("long"), F.lit(0).cast("long"), "conv"))
    ends = saved(_id_hashes(ends), folder, "ends")
    children = groups.select("up_a", "up_b").union(heads.select("up_a", "up_b")).groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b"))
    children = saved(children.agg(F.count("*").alias("n_children")), folder, "children")
    below = _below(shared, heads, groups)

    alone = marked.where("kind <> 'shared'").select(
        F.col("conv").alias("first"), "depth", "kind", "up_a", "up_b", F.lit(1).cast("long").alias("n_convs"),
        F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("conv").cast("string"), 256)).otherwise(EMPTY).alias("ends_sha256"),
    )
    several = groups.join(below, ["a", "b"], "left").join(children, ["a", "b"], "left").join(ends, ["a", "b"], "left").select(
        "first", "depth", F.lit("shared").alias("kind"), "up_a", "up_b", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(EMPTY)).alias("ends_sha256"),
    )
    inner = several.union(alone.where("kind = 'head'"))
    above = groups.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("first").alias("above"))
    parent = F.when(F.col("depth") == 1, F.lit(lowest)).otherwise(F.coalesce("above", "first"))
    inner = inner.join(above, ["up_a", "up_b"], "left").withColumn("parent_conv_id", parent)
    nodes = inner.unionByName(alone.where("kind = 'tail'").withColumn("parent_conv_id", F.col("first")), allowMissingColumns=True)
    nodes = nodes.withColumnRenamed("first", "conv_id").select(NODE)
    return nodes.union(_root(spark, marked, groups, children, ends, lowest, total))


def _schema() -> str:
    return ", ".join(f"{c} {'string' if c == 'ends_sha256' else 'bigint'}" for c in NODE)


def _paths(turns: DataFrame) -> DataFrame:
    """Every beginning: digest, digest of the one a turn shorter, bytes before and in the last turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), "turn", F.octet_length(text).cast("long").alias("bytes"),
        F.xxhash64(F.lit(1), role, text).alias("hash_a"), F.xxhash64(F.lit(2), role, text).alias("hash_b"),
    )
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "hash_a", "hash_b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    said = said.withColumn("depth", F.row_number().over(order).cast("long")).withColumn("last", F.lead("conv").over(order).isNull())
    said = said.withColumn("own_a", F.xxhash64("hash_a", "depth")).withColumn("own_b", F.xxhash64("hash_b", "depth"))
    said = said.withColumn("a", F.bit_xor("own_a").over(so_far)).withColumn("b", F.bit_xor("own_b").over(so_far))
    return said.select(
        "conv", "depth", "last", "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("up_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("up_b"),
        (F.sum("bytes").over(so_far) - F.col("bytes")).alias("before"), "bytes",
    )


def _cells(a: pa.Array, b: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each digest's cell in either row of the sketch; the second row is numbered after the first."""
    one, two = (x.to_numpy() & ((1 << bits) - 1) for x in (a, b))
    return one.astype(np.uint32), (two + (1 << bits)).astype(np.uint32)


def _repeated_cells(paths: DataFrame, cell_bits: int) -> np.ndarray:
    """The cells of both rows of the sketch that count more than one digest, as bitmaps."""

    def packed(cells: list[np.ndarray]) -> pa.RecordBatch:
        cell, n = np.unique(np.concatenate(cells), return_counts=True)
        block, start = np.unique(cell // BLOCK, return_index=True)
        once, twice = [], []
        for i, j in zip(start, [*start[1:], len(cell)], strict=True):
            at, more = (cell[i:j] % BLOCK).astype(np.uint16), n[i:j] > 1
            once.append(at[~more].tobytes())
            twice.append(at[more].tobytes())
        columns = [pa.array(block.astype(np.int32)), pa.array(once, pa.binary()), pa.array(twice, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["block", "once", "twice"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, held = [], 0
        for batch in batches:
            cells += _cells(batch.column("a"), batch.column("b"), cell_bits)
            held += batch.num_rows
            if held >= HELD:
                yield packed(cells)
                cells, held = [], 0
        if held:
            yield packed(cells)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bits(block: int, count: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"block": block, "bits": np.packbits(count > 1).tobytes()}], pa.schema([("block", pa.int32()), ("bits", pa.binary())]))

        current, count = None, np.zeros(BLOCK, np.uint8)
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != current:
                    if current is not None and count.max() > 1:
                        yield bits(current, count)
                    current, count = row["block"], np.zeros(BLOCK, np.uint8)
                once = np.frombuffer(row["once"], np.uint16)
                count[once] = np.minimum(count[once] + 1, 2)
                count[np.frombuffer(row["twice"], np.uint16)] = 2
        if current is not None and count.max() > 1:
            yield bits(current, count)

    parts = paths.select("a", "b").mapInArrow(counted, "block int, once binary, twice binary")
    found = parts.repartition("block").sortWithinPartitions("block").mapInArrow(added, "block int, bits binary")
    out = np.zeros(max(2 << cell_bits, BLOCK) // 8, np.uint8)
    for block, bits in found.collect():
        out[block * BLOCK // 8 : (block + 1) * BLOCK // 8] = np.frombuffer(bits, np.uint8)
    return out


def _marked(paths: DataFrame, repeated: np.ndarray, cell_bits: int) -> DataFrame:
    """``paths`` with their kind: ``shared`` (possibly), ``head`` (the first that isn't) or ``tail`` (longer ones)."""
    bitmap = paths.sparkSession.sparkContext.broadcast(repeated)

    def several(a: pa.Array, b: pa.Array) -> np.ndarray:
        hit = np.ones(len(a), bool)
        for cell in _cells(a, b, cell_bits):
            hit &= (bitmap.value[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
        return hit

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = several(batch.column("a"), batch.column("b"))
            above = several(batch.column("up_a"), batch.column("up_b")) | (batch.column("depth").to_numpy() == 1)
            kind = np.where(~above, "tail", np.where(own, "shared", "head"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(kind, pa.string())], [*batch.schema.names, "kind"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in paths.schema)
    return paths.mapInArrow(mark, f"{fields}, kind string")


def _groups(shared: DataFrame) -> DataFrame:
    """The distinct beginnings among those possibly shared."""
    same = [F.min(c).alias(c) for c in ("depth", "bytes", "up_a", "up_b")]
    return shared.groupBy("a", "b").agg(F.min("conv").alias("first"), F.count("*").alias("n_convs"), F.bool_and("last").alias("leaf"), *same)


def _below(shared: DataFrame, heads: DataFrame, groups: DataFrame) -> DataFrame:
    """Leaves and saved bytes in the subtree of each group.

    ``told`` is, for each conversation, the bytes before the first node that it tells (all its bytes
    if it tells none), and whether it tells a leaf.
    """
    placed = shared.join(groups.select("a", "b", "first", "leaf"), ["a", "b"])
    tells = F.col("conv") == F.col("first")
    rows = placed.select("conv", F.when(tells, F.col("before")).alias("start"), (F.col("before") + F.col("bytes")).alias("end"), (tells & F.col("leaf")).alias("leaf"))
    rows = rows.union(heads.select("conv", "before", "before", F.lit(True)))
    told = rows.groupBy("conv").agg(F.coalesce(F.min("start"), F.max("end")).alias("start"), F.max("leaf").cast("long").alias("leaf"))
    saves = F.greatest(F.col("start") - F.col("before"), F.lit(0))
    sums = shared.join(told, "conv").groupBy("a", "b")
    return sums.agg(F.sum("leaf").alias("n_leaves"), F.sum(saves).alias("saved_tokens"))


def _id_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of each digest, joined by commas.

    Ids are put in order and joined in many tasks; what is left for one task is to hash a digest's pieces.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, conv = (batch.column(c).to_numpy() for c in ("a", "b", "conv"))
            start = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][: len(a)])
            texts = [",".join(map(str, conv[i:j].tolist())) for i, j in zip(start, [*start[1:], len(a)], strict=True)]
            columns = [pa.array(a[start]), pa.array(b[start]), pa.array(conv[start]), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "low", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, hashed, done = None, None, []

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(done, pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))

        for batch in batches:
            for row in batch.to_pylist():
                if (row["a"], row["b"]) == key:
                    hashed.update(b"," + row["ids"].encode())
                    continue
                if key:
                    done.append({"a": key[0], "b": key[1], "ends_sha256": hashed.hexdigest()})
                key, hashed = (row["a"], row["b"]), hashlib.sha256(row["ids"].encode())
            yield out()
            done.clear()
        if key:
            done.append({"a": key[0], "b": key[1], "ends_sha256": hashed.hexdigest()})
            yield out()

    ordered = ends.toDF("a", "b", "conv").repartitionByRange("a", "b", "conv").sortWithinPartitions("a", "b", "conv")
    pieces = ordered.mapInArrow(join, "a bigint, b bigint, low bigint, ids string")
    return pieces.repartition("a", "b").sortWithinPartitions("a", "b", "low").mapInArrow(digest, "a bigint, b bigint, ends_sha256 string")


def _root(spark, marked: DataFrame, groups: DataFrame, children: DataFrame, ends: DataFrame, lowest: int, total: int) -> DataFrame:
    """The node of the empty beginning, from totals over all others."""
    leaves = marked.where("kind <> 'shared' and last").count() + groups.where("leaf").count()
    spared = groups.agg(F.sum(F.expr("(n_convs - 1) * bytes"))).first()[0] or 0
    at_root = "a = 0 and b = 0"
    below = children.where(at_root).select("n_children").first()
    silent = ends.where(at_root).select("ends_sha256").first()
    row = (lowest, 0, None, total, below[0] if below else 0, max(leaves, 1), spared, silent[0] if silent else EMPTY)
    return spark.createDataFrame([row], _schema())
