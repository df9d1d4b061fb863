"""Mixing of sources to target weights by weighted fair queueing.

Every source is a queue that sends its documents in shuffled order, again from the start if its
target is larger than the source. A document's virtual finish time is the number of words its source
has sent by then, divided by the source's target. Taking documents by finish time keeps all sources
in step with their targets at every point of the sequence, so it can be cut at any budget.

Nothing gathers a whole source: running sums are taken within slices of its shuffled order, and over
the slices' totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.session import run_dir, saved

# Rows of one source that a task sums one by one.
SLICE_ROWS = 5_000


def source_targets(sizes: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Add ``target``: each source's share of the budget by ``weight``, limited to its size.

    No source is asked for more than ``max_repeats`` times its ``source_size``. What it can't give is
    shared among the others by weight, until none is above its limit. If all reach it, the budget
    can't be met and every target is its limit.
    """
    limit, level = F.col("source_size") * max_repeats, 0.0
    while True:
        full = limit <= F.col("weight") * level
        row = sizes.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)).alias("given"),
            F.coalesce(F.sum(F.when(~full, F.col("weight").cast("double"))), F.lit(0.0)).alias("open"),
        ).first()
        if not row.open:
            return sizes.withColumn("target", limit.cast("double"))
        if (higher := max(0.0, budget - row.given) / row.open) <= level:
            return sizes.withColumn("target", F.least(limit, F.col("weight") * level).cast("double"))
        level = higher


def _running(rows: DataFrame, keys: list[str], order: list[Column], slices: Column, value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows of the same keys that come earlier.

    ``slices`` numbers consecutive parts of the order, so that only a part is ever sorted at once.
    """
    rows = rows.withColumn("slice", slices)
    totals = rows.groupBy(*keys, "slice").agg(F.sum(value).alias("in_slice"))
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("start", F.coalesce(F.sum("in_slice").over(earlier), F.lit(0))).drop("in_slice")
    within = Window.partitionBy(*keys, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = rows.withColumn("inner", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return inner.join(starts, [*keys, "slice"]).withColumn("before", F.col("start") + F.col("inner")).drop("slice", "start", "inner")


def plan_mix(
    docs: DataFrame, weights: DataFrame, id: str = "doc_id", source: str = "source", size: str = "size",
    budget: int | None = None, max_repeats: int = 3, seed: int = 17,
) -> DataFrame:
    """Decide how often each document is taken, so that sources come near their weights.

    ``docs`` gives each document's id, source and size in words; ``weights`` has ``source`` and
    ``weight``. The budget is the total of all sizes unless given. Returns a row per document: its
    id, source and size under the given names, ``source_size`` and ``target`` of its source,
    ``copies`` (0 to ``max_repeats``) and ``finish``, the virtual time at which its first copy ends.

    The targets add up to the budget, so the budget is spent at virtual time 1. A copy is taken if
    its middle lies before that, so a source misses its target by half a document at most. A null
    source is a source like others. Documents without an id, or of a source without a weight, take no
    part. A null or negative size counts as 0, and such documents are taken once. The order within a
    source is shuffled by a hash of the id and ``seed``; reruns agree.
    """
    folder = run_dir(docs.sparkSession, "mix")
    rows = docs.where(F.col(id).isNotNull()).select(
        F.col(id).alias("id"), F.col(source).isNotNull().alias("named"), F.coalesce(F.col(source), F.lit("")).alias("source"),
        F.greatest(F.col(size).cast("long"), F.lit(0)).alias("size"), F.xxhash64(F.col(id), F.lit(seed)).alias("turn"),
    )
    rows = saved(rows, folder, "rows")
    given = weights.select(F.col("source").isNotNull().alias("named"), F.coalesce("source", F.lit("")).alias("source"), "weight")
    sizes = rows.groupBy("named", "source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sizes = saved(sizes.join(given, ["named", "source"]), folder, "sizes")
    if budget is None:
        budget = sizes.agg(F.sum("source_size")).first()[0] or 0
    sources = saved(source_targets(sizes, float(budget), max_repeats), folder, "sources")

    share = F.shiftrightunsigned("turn", 1) / F.lit(2.0**63)
    slices = F.floor(share * F.ceil(F.col("n") / SLICE_ROWS))
    order = [F.shiftrightunsigned("turn", 1), F.col("turn"), F.col("id")]
    queued = _running(rows.join(sources, ["named", "source"]), ["named", "source"], order, slices, "size")
    passes = F.expr("floor((target - before - size / 2) / source_size) + 1")
    copies = F.when(F.col("source_size") == 0, 1).otherwise(F.least(F.greatest(passes, F.lit(0)), F.lit(max_repeats)))
    return queued.select(
        F.col("id").alias(id), F.when(F.col("named"), F.col("source")).alias(source), F.col("size").alias(size),
        "source_size", "target", copies.cast("int").alias("copies"),
        F.coalesce(F.expr("try_divide(before + size, target)"), F.lit(0.0)).alias("finish"),
    )


def mixed(docs: DataFrame, plan: DataFrame, id: str = "doc_id") -> DataFrame:
    """The documents in the order of the mix, each as often as the plan takes it."""
    turns = plan.where("copies > 0").select(
        F.col(id), F.explode(F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda k: (
            F.col("finish") + k * F.coalesce(F.expr("try_divide(source_size, target)"), F.lit(0.0))
        ))).alias("__finish")
    )
    return docs.join(turns, id).sort("__finish", id).drop("__finish")
