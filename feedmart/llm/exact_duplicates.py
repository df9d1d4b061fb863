"""Exact duplicates: a filter of repeated hashes decides which rows have to meet.

1. Every text becomes the SHA-256 of its normal form, written once with the row's number.
2. First pass: documents are counted by ``SLOT_BITS`` bits of their hash. Only these slot numbers
   move. Slots with more than one document go into a Bloom filter of bounded size.
3. Second pass: a row that the filter does not know has no equal and passes straight through. The
   others are grouped by their whole hash, which also clears those that the filter let pass in vain.

With far more repeated slots than the filter is made for, more rows are grouped for nothing, but none
that has an equal is ever missed.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.session import run_dir, saved

SLOT_BITS = 32
# Numbers of 64 bits in the Bloom filter; it stays sharp up to about 8 million repeated slots.
FILTER_WORDS = 1 << 20


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all other letters as they are."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose texts are the same but for the case of A-Z; the largest id of a group stays.

    Returns one row per input row: ``id`` under its own name, ``keep_id`` (id of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of the lower-cased text). A null text equals an empty
    one. A null id is smaller than any other. If the largest id of a group is repeated, one of its
    rows stays.
    """
    folder = run_dir(docs.sparkSession, "exact-duplicates")
    digest = F.unhex(F.sha2(lower_ascii(F.coalesce(F.col(text).cast("string"), F.lit(""))), 256))
    hashed = docs.select(F.col(id).alias("id"), F.monotonically_increasing_id().alias("row"), digest.alias("digest"))
    hashed = saved(hashed, folder, "hashed")

    marked = _marked(hashed)
    alone = marked.where("not repeated").select("id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    maybe = marked.where("repeated")
    top = F.max(F.struct("id", "row")).alias("top")
    groups = saved(maybe.groupBy("digest").agg(F.count("*").alias("group_size"), top).where("group_size > 1"), folder, "groups")
    met = maybe.join(groups, "digest", "left").select(
        "id", "digest", F.when(F.col("top").isNull(), F.col("id")).otherwise(F.col("top.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), F.coalesce(F.col("row") == F.col("top.row"), F.lit(True)).alias("kept"),
    )
    sha = F.lower(F.hex("digest")).alias("text_sha256")
    return alone.union(met).select(F.col("id").alias(id), "keep_id", "group_size", "kept", sha)


def _marked(hashed: DataFrame) -> DataFrame:
    """``hashed`` with a flag for rows whose slot may hold another document."""
    slot = F.expr(f"shiftrightunsigned(xxhash64(digest), {64 - SLOT_BITS})")
    slots = hashed.groupBy(slot.alias("slot")).agg(F.count("*").alias("n")).where("n > 1")
    seen = slots.groupBy(_word("slot").alias("word")).agg(F.bit_or(_bits("slot")).alias("seen"))
    placed = hashed.withColumn("slot", slot).withColumn("word", _word("slot"))
    known = placed.join(F.broadcast(seen), "word", "left")
    repeated = F.coalesce(_bits("slot").bitwiseAND(F.col("seen")) == _bits("slot"), F.lit(False))
    return known.select("id", "row", "digest", repeated.alias("repeated"))


def _word(slot: str) -> Column:
    return F.pmod(F.xxhash64(slot), F.lit(FILTER_WORDS))


def _bits(slot: str) -> Column:
    """Three of 64 bits, chosen by the slot."""
    one, two, three = (F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({slot}), {at}) & 63 as int))") for at in (40, 46, 52))
    return one.bitwiseOR(two).bitwiseOR(three)
