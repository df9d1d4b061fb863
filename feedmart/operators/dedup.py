"""Set operations: append by name and keep-first per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.operators.layout import col

# Numbers of 64 bits in the filter of repeated hashes; it stays sharp up to about 8 million of them.
FILTER_WORDS = 1 << 20


def append_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """UNION ALL by column name, history first; missing columns read null, duplicates kept."""
    return history.unionByName(batch, allowMissingColumns=True)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key (null equal to null): the row that sorts first by ``order``.

    Written as ``min(struct(order..., row))`` per key rather than a window:
    the hash aggregate combines map-side, so a key holding a large share of
    the rows is reduced inside each task instead of landing whole in one
    task. ``order`` must make rows unique within a key.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[col(c).alias(f"__o{i}") for i, c in enumerate(order)],
        *[col(c).alias(f"__v{i}") for i, c in enumerate(rest)],
    )
    agg = df.groupBy(*[col(k) for k in keys]).agg(F.min(packed).alias("__first"))
    out = [col(c) if c in keys else F.col("__first").getField(f"__v{rest.index(c)}").alias(c) for c in df.columns]
    return agg.select(*out)


def maybe_repeated(df: DataFrame) -> DataFrame:
    """The rows of ``df`` that may have an equal row (null equal to null), and few others.

    Only hashes move: rows are counted by theirs, and those that repeat go into a Bloom filter of
    bounded size that is sent to the rows. A row that has an equal is never left out.
    """
    mark = F.xxhash64(*[col(c) for c in df.columns])
    again = df.groupBy(mark.alias("__mark")).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
    word, bits = F.pmod("__mark", F.lit(FILTER_WORDS)), _bits("__mark")
    seen = again.groupBy(word.alias("__word")).agg(F.bit_or(bits).alias("__seen"))
    known = df.withColumn("__mark", mark).withColumn("__word", word).join(F.broadcast(seen), "__word")
    return known.filter(bits.bitwiseAND(F.col("__seen")) == bits).select(*[col(c) for c in df.columns])


def _bits(mark: str) -> Column:
    """Three of 64 bits, chosen by a hash."""
    one, two, three = (F.expr(f"shiftleft(1L, cast(shiftrightunsigned({mark}, {at}) & 63 as int))") for at in (40, 46, 52))
    return one.bitwiseOR(two).bitwiseOR(three)
