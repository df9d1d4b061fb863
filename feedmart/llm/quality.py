"""Quality rules for documents, judged for whole hosts as well.

Each document is measured and held against a few rules. The share of a host's documents that break
a rule says how the host's pages are made; for a host with few documents that share is mostly
chance, so it is shrunk towards the rate of all hosts with a beta prior that is fitted to how the
hosts' rates vary. A host whose shrunk rate is too high for a rule that rejects documents by itself
takes all of its documents with it. The other rules can fit what a host is for, such as source code;
there a high rate rejects only the documents that break the rule.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.llm import words
from feedmart.session import run_dir, saved

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# What breaks each rule, in terms of the measures. The first two reject a document by themselves;
# all of them count against its host.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
}
HOST_RULES = BASE_RULES | {
    "odd_word_length": "n_words > 0 and not word_chars between 2 * n_words and 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines >= 3 and 20 * n_dup_lines > n_words",
}
MAX_HOST_RATE = 0.75

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1


def _times_seen(value: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element, how often its row holds it, and whether an earlier one equals it."""
    key = words.mix(value + words.mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    new = np.ones(len(key), bool)
    new[1:] = key[order][1:] != key[order][:-1]
    group = np.cumsum(new) - 1
    times, again = np.empty(len(key), np.int64), np.empty(len(key), bool)
    times[order] = np.bincount(group, minlength=1)[group] if len(key) else 0
    again[order] = ~new
    return times, again


def _lines(cut: words.Words) -> words.Words:
    """The lines that hold a word, as spans of their own."""
    ends = np.union1d(np.flatnonzero(cut.data == 10), cut.offsets[1:])
    starts = np.r_[0, ends + (cut.data[np.minimum(ends, len(cut.data) - 1)] == 10)][:-1] if len(cut.data) else ends[:0]
    ends = ends[: len(starts)]
    held = np.searchsorted(cut.start, ends) > np.searchsorted(cut.start, starts)
    start, end = starts[held], ends[held]
    return words.Words(cut.data, cut.offsets, start, end, np.searchsorted(cut.offsets, start, side="right") - 1)


def _measure(column: pa.Array) -> list[np.ndarray]:
    cut = words.cut(column)
    rows = cut.rows

    def per_row(flags: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(flags)]
        return total[cut.offsets[1:]] - total[cut.offsets[:-1]]

    chars = per_row(((cut.data & 0xC0) != 0x80) & ~words.is_space(cut.data))
    symbols = per_row(_SYMBOL[cut.data])

    lines = _lines(cut)
    _, again = _times_seen(words.hashes(lines), lines.row)
    dup_lines = np.bincount(lines.row[again], minlength=rows)

    repeated = np.zeros(len(cut.start), bool)
    if len(cut.start) > 2:
        h = words.hashes(cut)
        window = words.mix(words.mix(h[:-2] + np.uint64(1)) + h[1:-1])
        window = words.mix(window + h[2:])
        at = np.flatnonzero(cut.row[:-2] == cut.row[2:])
        times, _ = _times_seen(window[at], cut.row[at])
        for k in range(3):
            repeated[at[times > 1] + k] = True
    return [cut.counts(), chars, symbols, dup_lines, np.bincount(cut.row[repeated], minlength=rows)]


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns of the documents, and a struct ``measures`` of their whole texts.

    Words are runs of anything but ASCII white space. ``word_chars`` are the characters in words,
    ``n_symbols`` counts ``# * $ % & | < >``, ``n_dup_lines`` the lines with a word that equal an
    earlier line, and ``n_repeat_words`` the words in three-word windows that occur more than once.
    A null text measures 0 throughout.
    """
    packed = docs.select(F.struct("*").alias("row"), F.col(text).cast("string").alias("text"))
    counted = T.StructType([T.StructField(m, T.LongType()) for m in MEASURES])
    schema = T.StructType([packed.schema["row"], T.StructField("measures", counted)])

    def measure(piece: pa.RecordBatch) -> pa.RecordBatch:
        arrays = [pa.array(x.astype(np.int64)) for x in _measure(piece.column("text"))]
        found = pa.StructArray.from_arrays(arrays, names=list(MEASURES))
        return pa.RecordBatch.from_arrays([piece.column("row"), found], ["row", "measures"])

    return words.map_texts(packed, "text", schema, measure)


def host_rates(judged: DataFrame, host: str, rules: dict[str, str], folder: str) -> DataFrame:
    """Each host's shrunk failure rate for each rule, as ``host`` and ``rate_<rule>`` columns.

    ``judged`` has the host and one boolean column for each rule. The prior's mean is the rate over
    all documents; its strength comes from how far the hosts' own rates spread beyond chance.
    """
    totals = judged.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n"), *(F.count_if(F.col(r)).alias(r) for r in rules)
    )
    totals = saved(totals, folder, "totals")
    every = totals.agg(
        F.sum("n").alias("n"), F.count("*").alias("hosts"), F.sum(F.col("n") * F.col("n")).alias("squares"),
        *(F.sum(r).alias(r) for r in rules), *(F.sum(F.expr(f"{r} * {r} / n")).alias(f"{r}_spread") for r in rules),
    ).first()
    rates = []
    for r in rules:
        mean, strength = _prior(every, r)
        rates.append(((F.col(r) + mean * strength) / (F.col("n") + strength)).alias(f"rate_{r}"))
    return saved(totals.select("host", *rates), folder, "rates")


def _prior(every, rule: str) -> tuple[float, float]:
    """Mean and strength of the beta prior by the method of moments over hosts."""
    n, hosts = every["n"] or 0, every["hosts"]
    mean = (every[rule] or 0) / n if n else 0.0
    noise = mean * (1 - mean)
    between = n - (every["squares"] or 0) / n if n else 0
    if hosts < 2 or noise == 0 or between <= 0:
        return mean, 1.0
    spread = (every[f"{rule}_spread"] - n * mean * mean - (hosts - 1) * noise) / between
    spread = min(max(spread, noise * 1e-6), noise / 2)
    return mean, noise / spread - 1


def quality_verdicts(
    docs: DataFrame, host: str = "source", text: str = "text", max_rate: float = MAX_HOST_RATE
) -> DataFrame:
    """Judge every document by the base rules and by its host.

    Returns all columns of ``docs`` in a struct ``row``, the struct ``measures``, ``base_failed`` (a
    base rule is broken), ``host_failed`` (a shrunk failure rate of the host is above ``max_rate``, for
    a base rule or for another rule that the document breaks) and ``kept`` (neither). Documents without a host are judged as one host. Texts are measured once
    for the hosts' rates and once for the result, so that they never have to be shuffled.
    """
    found = measured(docs, text).withColumn("host", F.col(f"row.{host}"))
    judged = found.select("host", *(F.expr(_on("measures", rule)).alias(name) for name, rule in HOST_RULES.items()))
    hosts = host_rates(judged, "host", HOST_RULES, run_dir(docs.sparkSession, "quality"))
    verdicts = hosts.select(F.col("host").alias("judged_host"), *((F.col(f"rate_{r}") > max_rate).alias(f"bad_{r}") for r in HOST_RULES))
    host_failed = F.expr(" or ".join(f"bad_{r}" if r in BASE_RULES else f"(bad_{r} and ({_on('measures', rule)}))" for r, rule in HOST_RULES.items()))
    base = F.expr(" or ".join(f"({_on('measures', rule)})" for rule in BASE_RULES.values()))
    joined = found.join(verdicts, F.col("host").eqNullSafe(F.col("judged_host")), "left")
    return joined.select(
        "row", "measures", base.alias("base_failed"), host_failed.alias("host_failed"), (~base & ~host_failed).alias("kept")
    )


def _on(struct: str, rule: str) -> str:
    """A rule with its measures taken from a struct."""
    return " ".join(f"{struct}.{x}" if x in MEASURES else x for x in rule.split(" "))
