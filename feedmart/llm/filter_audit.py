"""Interaction of document filters: what each removes in every order that they can run in.

Failing documents are kept as posting lists: for every part of the table and every range of its
documents, one ascending list of numbers for each filter. What a filter removes after others is the
difference between its list and the union of theirs. Lists are merged from the shortest step on, each
number being looked up in the longer list by a search that starts where the last one ended. Ranges
are independent, so their sizes are added up, and any part can be spread over all workers.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm import words
from feedmart.session import run_dir, saved

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#$%&*|"])
CAPITALS = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))


def filter_interactions(verdicts: DataFrame, filters: Sequence[str], marks: Sequence[str] = (), part: str = "part", separator: str = ",") -> DataFrame:
    """What every filter removes in every order of ``filters``, for each ``part``.

    ``verdicts`` has a row per document and a boolean column for each filter, true where the document
    fails; ``marks`` names further boolean columns whose losses are counted. Null is false there, and
    an empty text in ``part``. Repeated rows count each time.

    Returns, for each part, order (names joined by ``separator``) and ``step`` from 1: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing, but removed earlier), ``unique_fails`` (failing this
    filter only), ``<mark>_lost`` and ``shapley`` (removed by the filter, summed over all orders). There
    are as many orders as the factorial of the number of filters, so keep to a handful.
    """
    folder, lists = run_dir(verdicts.sparkSession, "filter-audit"), [*filters, *marks]
    flags = [F.coalesce(F.col(c).cast("boolean"), F.lit(False)).alias(f"f{i}") for i, c in enumerate(lists)]
    placed = verdicts.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.monotonically_increasing_id().alias("row"), *flags)
    postings = saved(_postings(saved(placed, folder, "placed"), len(lists)), folder, "postings")
    return _orders(_unions(postings, len(filters), len(marks)), filters, marks, separator)


def _postings(placed: DataFrame, n: int) -> DataFrame:
    """Failing rows of each filter, and marked rows, in ascending lists for each part and range of rows."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, row = batch.column("part").dictionary_encode(), batch.column("row").to_numpy()
            code = part.indices.to_numpy()
            start = np.flatnonzero(np.r_[True, code[1:] != code[:-1]][: len(code)])
            columns = [part.take(pa.array(start)).cast(pa.string()), pa.array(np.diff(np.r_[start, len(code)]))]
            for i in range(n):
                at = np.flatnonzero(batch.column(f"f{i}").to_numpy(zero_copy_only=False))
                edges = np.r_[np.searchsorted(at, start), len(at)].astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(edges), pa.array(row[at])))
            yield pa.RecordBatch.from_arrays(columns, ["part", "docs", *(f"f{i}" for i in range(n))])

    ordered = placed.repartitionByRange("part", "row").sortWithinPartitions("part", "row")
    return ordered.mapInArrow(listed, "part string, docs bigint, " + ", ".join(f"f{i} array<bigint>" for i in range(n)))


def _missing(ids: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ascending ``ids`` that are not in the ascending list ``among``, and their places there."""
    at = np.searchsorted(among, ids)
    new = np.ones(len(ids), bool)
    inside = at < len(among)
    new[inside] = among[at[inside]] != ids[inside]
    return ids[new], at[new]


def union_sizes(lists: Sequence[np.ndarray]) -> list[int]:
    """Sizes of the unions of all subsets of some ascending lists; bit ``i`` of a subset is list ``i``."""
    merged = [np.zeros(0, np.int64)]
    for subset in range(1, 1 << len(lists)):
        top = subset.bit_length() - 1
        rest, own = merged[subset - (1 << top)], lists[top]
        short, long = sorted((rest, own), key=len)
        new, at = _missing(short, long)
        merged.append(np.insert(long, at, new) if len(new) else long)
    return [len(m) for m in merged]


def _unions(postings: DataFrame, filters: int, marks: int) -> DataFrame:
    """Sizes of all unions of filters' lists for each part: ``sizes[0]``, and ``sizes[1]``... among marked rows."""
    names = ["part", "subset", "docs", *(f"u{k}" for k in range(marks + 1))]

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subsets = np.arange(1 << filters)
        for batch in batches:
            for i in range(batch.num_rows):
                lists = [batch.column(f"f{k}")[i].values.to_numpy() for k in range(filters + marks)]
                sizes = [union_sizes(lists[:filters])]
                for mark in lists[filters:]:
                    sizes.append(union_sizes([np.setdiff1d(x, _missing(x, mark)[0], assume_unique=True) for x in lists[:filters]]))
                columns = [pa.array([batch.column("part")[i].as_py()] * len(subsets)), pa.array(subsets)]
                columns.append(pa.array(np.full(len(subsets), batch.column("docs")[i].as_py())))
                yield pa.RecordBatch.from_arrays([*columns, *(pa.array(np.array(s)) for s in sizes)], names)

    sizes = postings.mapInArrow(sized, "part string, " + ", ".join(f"{c} bigint" for c in names[1:]))
    totals = sizes.groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in names[2:]))
    each = F.sort_array(F.collect_list(F.struct("subset", *names[2:]))).alias("each")
    return totals.groupBy("part").agg(each).select("part", F.col("each")[0]["docs"].alias("docs"), *(F.col(f"each.{c}").alias(c) for c in names[3:]))


def _orders(unions: DataFrame, filters: Sequence[str], marks: Sequence[str], separator: str) -> DataFrame:
    """One row for each part, order and step, read from the sizes of the unions."""
    n = len(filters)

    def summed(f: int) -> Column:
        """Rows that filter ``f`` removes after each set of others, times the orders that begin with that set."""
        others = [s for s in range(1 << n) if not s >> f & 1]
        ways = [factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()) for s in others]
        return sum((F.lit(w) * (F.col("u0")[s | 1 << f] - F.col("u0")[s]) for s, w in zip(others, ways, strict=True)), F.lit(0))

    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, f in enumerate(order, start=1):
            steps.append({"o": separator.join(filters[i] for i in order), "step": step, "f": f, "before": before, "after": before | 1 << f})
            before |= 1 << f
    listed = F.from_json(F.lit(json.dumps(steps)), "array<struct<o: string, step: int, f: int, before: int, after: int>>")
    rows = unions.withColumn("shapley", F.array(*map(summed, range(n)))).withColumn("s", F.explode(listed))

    def size(column: str, subset: str) -> Column:
        return F.expr(f"{column}[{subset}]")

    every = (1 << n) - 1
    removed = size("u0", "s.after") - size("u0", "s.before")
    return rows.select(
        "part", F.col("s.o").alias("filter_order"), F.col("s.step").alias("step"), (F.col("docs") - size("u0", "s.after")).alias("kept"),
        removed.alias("removed"), (size("u0", "shiftleft(1, s.f)") - removed).alias("redundant"),
        (size("u0", str(every)) - size("u0", f"{every} - shiftleft(1, s.f)")).alias("unique_fails"),
        *((size(f"u{k}", "s.after") - size(f"u{k}", "s.before")).alias(f"{mark}_lost") for k, mark in enumerate(marks, start=1)),
        size("shapley", "s.f").alias("shapley"),
    )


def basic_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Verdicts of five plain filters on every document, with what is known of its worth.

    True where a text A: has under 50 words, B: repeats over 35 % of its words, C: has over 5 % capitals,
    D: holds one of ``#$%&*|``, E: equals the text of a smaller ``doc_id``. ``good`` and ``toxic`` come from
    ``labels``. A null text is empty. A null id is no smaller id, and its copies do not fail E.
    """
    folder = run_dir(docs.sparkSession, "failures")

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        text = words.cut(batch.column("text"))
        data, edge = text.data, text.offsets
        n = text.counts()
        order = np.lexsort((h := words.hashes(text), text.row))
        h, row = h[order], text.row[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
        distinct = np.bincount(row[new], minlength=text.rows)

        def count(flags: np.ndarray) -> np.ndarray:
            sums = np.r_[0, np.cumsum(flags, dtype=np.int64)]
            return sums[edge[1:]] - sums[edge[:-1]]

        points, capitals = count((data & 0xC0) != 0x80), count(CAPITALS[data])
        fails = [n < 50, 100 * distinct < 65 * n, 100 * capitals > 5 * points, count(SYMBOLS[data]) > 0]
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "part", "digest")), *map(pa.array, fails)], ["id", "part", "digest", *"ABCD"])

    whole = F.coalesce(F.col("text").cast("string"), F.lit(""))
    given = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("source", F.lit("")).alias("part"), whole.alias("text"), F.unhex(F.sha2(whole, 256)).alias("digest"))
    flags = ", ".join(f"{c} boolean" for c in "ABCD")
    judged = saved(words.map_texts(given, "text", f"id bigint, part string, digest binary, {flags}", judge), folder, "judged")
    copies = judged.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = saved(copies.select("digest", "first"), folder, "copies")
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    found = judged.join(copies, "digest", "left").join(known, "id", "left")
    return found.select("id", "part", *"ABCD", (F.col("id") > F.col("first")).alias("E"), "good", "toxic")
