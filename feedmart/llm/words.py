"""Words of UTF-8 text columns as numpy arrays, for functions that run on Arrow batches.

A word is a longest run of bytes other than the ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). Those bytes never occur inside a longer UTF-8
character, so words can be cut on bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


@dataclass
class Words:
    """Words of some rows: ``data[start[i]:end[i]]`` is a word of row ``row[i]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)

    def bounds(self) -> np.ndarray:
        """Index of each row's first word, and the number of words last."""
        return np.searchsorted(self.row, np.arange(self.rows + 1))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each row's offset in them; null is empty."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offs, data = column.buffers()
    at = np.frombuffer(offs, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


#: ASCII white space, and that with all ASCII punctuation.
MARKS = _SPACE.copy()
MARKS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def is_space(data: np.ndarray) -> np.ndarray:
    return _SPACE[data]


def cut(column: pa.Array, lower: bool = False, between: np.ndarray = _SPACE) -> Words:
    """The words of a text column, A-Z in lower case if asked for.

    ``between`` flags the bytes that separate words.
    """
    data, offsets = utf8(column)
    if lower:
        data = _LOWER[data]
    inside = ~between[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = np.unique(offsets[1:-1])
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] |= inside[edges]
    last[edges - 1] |= inside[edges - 1]
    start = np.flatnonzero(first)
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, offsets, start, np.flatnonzero(last) + 1, row)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finishing steps of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        n = max(n, CHUNK_BYTES + 1)
        _powers = tuple(
            np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)], dtype=np.uint64)
            for base in (_BASE, pow(_BASE, -1, 1 << 64))
        )
    return _powers


def hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes.

    Each is a polynomial over the bytes, taken from running sums, so that all words are hashed at
    once. The sums run over blocks of about ``CHUNK_BYTES`` to bound memory on long texts.
    """
    out = np.empty(len(words.start), np.uint64)
    i = 0
    while i < len(out):
        base = words.start[i]
        j = max(i + 1, int(np.searchsorted(words.end, base + CHUNK_BYTES, side="right")))
        start, end = words.start[i:j] - base, words.end[i:j] - base
        up, down = _power_tables(int(end[-1]) + 1)
        sums = np.zeros(end[-1] + 1, np.uint64)
        np.cumsum((words.data[base : base + end[-1]].astype(np.uint64) + np.uint64(1)) * up[: end[-1]], out=sums[1:])
        out[i:j] = (sums[end] - sums[start]) * down[start]
        i = j
    return mix(out)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the row of each, in text order.

    A row with fewer words gives one hash of its whole sequence; a row without words none.
    """
    h, n = hashes(words), words.counts()
    full = np.maximum(n - size + 1, 0)
    first = words.bounds()[:-1]
    at = np.repeat(first - np.r_[0, np.cumsum(full)[:-1]], full) + np.arange(full.sum())
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out = mix(out + h[at + k] + np.uint64(k + 1))
    row = np.repeat(np.arange(words.rows), full)
    short = np.flatnonzero((n > 0) & (n < size))
    if len(short):
        own = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = n[short] > k
            own[has] = mix(own[has] + h[first[short[has]] + k] + np.uint64(k + 1))
        out, row = np.r_[out, own], np.r_[row, short]
        order = np.argsort(row, kind="stable")
        out, row = out[order], row[order]
    return out, row


def pieces(batch: pa.RecordBatch, text: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about ``size`` bytes of text each, a longer row alone."""
    _, offsets = utf8(batch.column(text))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield batch.slice(i, j - i)
        i = j


def map_texts(df: DataFrame, text: str, schema: str, f: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """Apply ``f`` to slices of Arrow batches whose text column stays small enough for numpy work."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                yield f(piece)

    return df.mapInArrow(run, schema)


def word_count(text: str) -> F.Column:
    """Number of words of a text column; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)).cast("long"), F.lit(0).cast("long"))
