"""Near-duplicate documents: similarity sketches, banding, and confirmation on whole shingle sets.

1. Every document becomes the set of its distinct word shingles and a sketch of that set
   (``sketches``). Documents with equal sets are one class from here on, however many there are.
2. The sketch is cut into bands; classes that agree on a whole band share a bucket. Enough bands are
   taken that a pair at the wanted similarity misses every bucket less than once in a million.
3. In each bucket, every class is compared with the bucket's most central one, and in small buckets
   with all others. Large buckets thus cost as many comparisons as they have members.
4. Large buckets whose members are still in several components are settled exactly: two sets that
   are similar enough differ from the bucket's centre in partly the same shingles, one of which
   stands early in both if all are ordered alike.

Comparisons always use whole sets, so no link is accepted on a sketch alone.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm import sketches, words
from feedmart.operators.components import connected_components
from feedmart.session import run_dir, saved

BAND_ROWS = 5
MISSED = 1e-6
# Buckets up to this size are compared pair by pair; larger ones take steps 3 and 4.
SMALL_BUCKET = 32
# Slots of 64 bits in the filter that picks the texts to compare; it stays sharp up to about 8 million of them.
FILTER_SLOTS = 1 << 20
# 256 parities of a shingle set, in four numbers.
PARITIES = """transform(sequence(0, 3), k -> aggregate(
    filter(shingles, s -> (s & 3) = k), 0L, (bits, s) -> bits ^ shiftleft(1L, cast((s >> 2) & 63 as int))))"""


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` of 100.

    Words are compared with A-Z in lower case. Returns one row per input row: ``id`` under its own
    name, ``n_shingles`` (distinct shingles), ``component_id`` (smallest id reachable through links,
    its own included) and ``kept`` (whether it is that smallest id). A text shorter than a shingle
    counts as one; null, empty and blank texts have no shingle and link with nothing. Rows without
    an id can't be named in a result and are left out; a repeated id gives a row for each.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near-duplicates")
    docs = docs.where(F.col(id).isNotNull()).select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    count = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))
    prints = saved(_prints(docs, kind, shingle, count), folder, "prints")

    same = ["n_shingles", "set_a", "set_b"]
    classes = prints.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("copy_of"))
    members = saved(prints.drop("bands").join(classes, same, "left"), folder, "members")
    first = classes.select(F.col("copy_of").alias("id"))
    shared = saved(_buckets(prints.join(first, "id", "left_semi").dropDuplicates(["id"])), folder, "shared")
    buckets = saved(_centred(shared), folder, "buckets")

    compared = saved(buckets.select("id").distinct(), folder, "compared")
    sets = _sets(_probably_in(docs, compared), kind, shingle).join(compared, "id", "left_semi")
    sets = saved(sets.dropDuplicates(["id"]), folder, "sets")
    links = saved(confirm(_candidates(buckets), sets, percent), folder, "links")
    groups = saved(connected_components(links, f"{folder}/groups"), folder, "grouped")

    unsettled = saved(_unsettled(buckets, groups), folder, "unsettled")
    if not unsettled.isEmpty():
        early = saved(_early(unsettled, sets, percent), folder, "early")
        more = saved(confirm(_sharing_early(unsettled, early, percent), sets, percent), folder, "more-links")
        if not more.isEmpty():
            groups = saved(connected_components(links.union(more), f"{folder}/regrouped"), folder, "all-grouped")

    found = members.join(groups.withColumnRenamed("node", "copy_of"), "copy_of", "left")
    component = F.coalesce("component", "copy_of", "id")
    return found.select(
        F.col("id").alias(id), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def _distinct(piece: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a batch, their rows, and where each row begins."""
    cut = words.cut(piece.column("text"), lower=True)
    element, row = words.shingles(cut, size)
    edge = np.searchsorted(row, np.arange(cut.rows + 1))
    for a, b in zip(edge[:-1], edge[1:], strict=True):
        element[a:b].sort()
    new = np.ones(len(row), bool)
    new[1:] = (element[1:] != element[:-1]) | (row[1:] != row[:-1])
    element, row = element[new], row[new]
    return element, row, np.searchsorted(row, np.arange(cut.rows + 1))


def _prints(docs: DataFrame, kind: str, shingle: int, count: int) -> DataFrame:
    """Set size, two independent sums that name the set, and band keys of every document."""

    def digest(piece: pa.RecordBatch) -> pa.RecordBatch:
        element, row, edge = _distinct(piece, shingle)
        rows = piece.num_rows
        sums = []
        for salt in (1, 2):
            running = np.zeros(len(element) + 1, np.uint64)
            np.cumsum(words.mix(element + np.uint64(salt)), out=running[1:])
            sums.append(pa.array((running[edge[1:]] - running[edge[:-1]]).view(np.int64)))
        keys = sketches.bands(sketches.sketch(element, row, rows, count * BAND_ROWS), count)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * count), pa.array(keys.ravel().view(np.int64)))
        return pa.RecordBatch.from_arrays(
            [piece.column("id"), pa.array(np.diff(edge)), *sums, lists], ["id", "n_shingles", "set_a", "set_b", "bands"]
        )

    schema = f"id {kind}, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"
    return words.map_texts(docs, "text", schema, digest)


def _sets(docs: DataFrame, kind: str, shingle: int) -> DataFrame:
    """The whole shingle set of every document."""

    def listed(piece: pa.RecordBatch) -> pa.RecordBatch:
        element, _, edge = _distinct(piece, shingle)
        lists = pa.ListArray.from_arrays(pa.array(edge.astype(np.int32)), pa.array(element.view(np.int64)))
        return pa.RecordBatch.from_arrays([piece.column("id"), lists], ["id", "shingles"])

    return words.map_texts(docs, "text", f"id {kind}, shingles array<bigint>", listed)


def _probably_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is in ``ids``, and a few others, without moving any text.

    A Bloom filter of at most ``FILTER_SLOTS`` rows goes to the documents. With far more ids than it
    is made for, it lets more of the others pass, but never holds one of ``ids`` back.
    """
    code = F.xxhash64("id")
    slot = F.pmod(code, F.lit(FILTER_SLOTS)).alias("slot")
    bits = [F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(id), {at}) & 63 as int))") for at in (40, 46, 52)]
    marks = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])
    seen = ids.select(slot, marks.alias("marks")).groupBy("slot").agg(F.bit_or("marks").alias("seen"))
    marked = docs.select("*", slot, marks.alias("marks")).join(F.broadcast(seen), "slot")
    return marked.where(F.col("marks").bitwiseAND(F.col("seen")) == F.col("marks")).select(docs.columns)


def _buckets(prints: DataFrame) -> DataFrame:
    """Band keys that several classes share, with each class in them and their number."""
    keys = prints.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return keys.join(shared, "key")


def _pair(x: str, y: str) -> list[F.Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _centred(buckets: DataFrame) -> DataFrame:
    """Buckets with their most central member.

    A class that meets many others over all its bands lies in the middle of its group, as the text
    does that the others were edited from.
    """
    reach = buckets.groupBy("id").agg(F.sum("size").alias("reach"))
    top = buckets.join(reach, "id").groupBy("key").agg(F.max(F.struct("reach", "id")).alias("top"))
    return buckets.join(top.select("key", F.col("top.id").alias("centre"), "top.reach"), "key")


def _candidates(buckets: DataFrame) -> DataFrame:
    """Pairs of each bucket's members with its centre; in small buckets, all pairs."""
    stars = buckets.where("id <> centre").select(*_pair("id", "centre"))
    small = buckets.where(F.col("size") <= SMALL_BUCKET).select("key", "id")
    pairs = small.join(small.withColumnRenamed("id", "other"), "key").where("id < other").select(*_pair("id", "other"))
    return stars.union(pairs).distinct()


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("in_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("in_b"))
    both = pairs.join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("in_a", "in_b"))
    return both.where((100 + percent) * common >= percent * (F.size("in_a") + F.size("in_b"))).select("a", "b")


def _unsettled(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of large buckets that hold more than one component, with centre and both components.

    A group of edited copies fills many buckets, whose centres differ by a few edits. Each centre is
    replaced by the most central one that it shares a bucket and its component with, so that most
    members appear once. All members of a bucket still have one centre.
    """
    large = buckets.where(F.col("size") > SMALL_BUCKET).join(groups.withColumnRenamed("node", "id"), "id", "left")
    large = large.withColumn("component", F.coalesce("component", "id"))
    split = large.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    known = large.select(F.col("id").alias("centre"), F.col("component").alias("around")).distinct()
    near = large.join(known, "centre").where("component = around").groupBy("id").agg(F.max(F.struct("reach", "centre")).alias("top"))
    middle = near.select(F.col("id").alias("centre"), F.col("top.centre").alias("middle"))
    members = large.join(split, "key", "left_semi").select("centre", "id", "component").distinct().join(middle, "centre")
    members = members.select(F.col("middle").alias("centre"), "id", "component").distinct()
    return members.join(known, "centre")


def _early(unsettled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The early differences of each member from its centre, the rarer kind first.

    A member differs from the centre by shingles that only it has, which few members share, and by
    shingles that only the centre has. Two members of ``n`` and ``m`` shingles with ``d`` and ``e``
    differences are ``d + e`` less twice their common differences apart. So the more they differ from
    the centre, the more differences a similar pair has in common, and the first of these stands
    early in both: ``own`` and ``lacks`` count the differences of either kind from it onward.
    Members similar to the centre are taken for its component, which they will join. ``bits`` holds
    parities of the whole set; as many as differ between two sets, they are at least apart.
    """
    middle = sets.select(F.col("id").alias("centre"), F.col("shingles").alias("core"))
    placed = unsettled.join(sets, "id").join(middle, "centre").withColumn("n", F.size("shingles"))
    placed = placed.withColumn("more", F.array_except("shingles", "core")).withColumn("less", F.array_except("core", "shingles"))
    placed = placed.withColumn("more_n", F.size("more")).withColumn("d", F.size("more") + F.size("less"))
    placed = placed.withColumn("bits", F.expr(PARITIES))
    close = F.expr(f"{100 + percent} * d <= {100 - percent} * (n + size(core))")
    placed = placed.withColumn("component", F.when(close, F.col("around")).otherwise(F.col("component")))
    first = F.slice(F.concat("more", "less"), 1, F.expr(f"cast(floor({100 - percent} * n / {percent}) as int) + 1"))
    early = placed.select("centre", "component", "id", "n", "d", "more_n", "bits", F.posexplode(first).alias("at", "shingle"))
    own, lacks = F.expr("greatest(more_n - at, 0)"), F.expr("d - greatest(more_n, at)")
    return early.withColumn("own", own).withColumn("lacks", lacks).drop("at", "more_n")


def _sharing_early(unsettled: DataFrame, early: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components around one centre that can be similar enough.

    Two members so close to the centre that they need no common difference are both similar to the
    centre, so every member is paired with it. For the others, components are compared as a whole for
    each set size before their members are, which passes over the many members of a large group that
    can't be similar.
    """
    stars = unsettled.where("id <> centre").select(*_pair("id", "centre"))
    whole = early.groupBy("centre", "shingle", "component", "n").agg(
        F.max("own").alias("own"), F.max("lacks").alias("lacks"), F.min("d").alias("d"),
        F.when(F.count("*") == 1, F.min("bits")).alias("bits"),
    )

    def fits(x: str, y: str) -> F.Column:
        common = f"(least({x}.own, {y}.own) + least({x}.lacks, {y}.lacks))"
        parities = " + ".join(f"bit_count({x}.bits[{k}] ^ {y}.bits[{k}])" for k in range(4))
        apart = f"greatest({x}.d + {y}.d - 2 * {common}, {parities})"
        return F.expr(f"{100 + percent} * {apart} <= {100 - percent} * ({x}.n + {y}.n)")

    same = "x.centre = y.centre and x.shingle = y.shingle"
    near = early.alias("x").join(whole.alias("y"), F.expr(f"{same} and x.component <> y.component") & fits("x", "y"))
    near = near.select("x.centre", "x.shingle", "x.id", "x.n", "x.d", "x.own", "x.lacks", "x.bits", F.expr("y.component as other"), F.expr("y.n as other_n"))
    met = near.alias("x").join(early.alias("y"), F.expr(f"{same} and x.other = y.component and x.other_n = y.n") & fits("x", "y"))
    return met.select(*_pair("x.id", "y.id")).union(stars).distinct()
