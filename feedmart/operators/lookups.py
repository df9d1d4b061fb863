"""Enrichment joins against lookup tables.

Every enrichment is a single-key left equi-join. Two rules carry the
reports' meaning and are kept on purpose:

* null keys match null keys (``<=>``), so a lookup row with a null key
  attaches to every feed row whose key is null;
* lookup keys are not checked, so a key listed twice repeats the feed row.

Lookups are small mapping tables, but "small" is checked, not assumed: a
lookup is broadcast only when its rows and its bytes are under a bound, otherwise
the join is left to Spark's planner (sort-merge with adaptive skew splitting).
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.repair import override_by_key
from feedmart.operators.layout import col, with_exact

BROADCAST_ROWS_CONF = "feedmart.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES_CONF = "feedmart.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024

_counter = itertools.count()


def broadcast_limit(df: DataFrame) -> int:
    raw = df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS))
    return int(raw)


def broadcast_fit(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """One row whose ``fits`` tells whether rows and bytes of ``df`` are within the bounds.

    At most one row over the bound is read. A value counts as the length of its text and eight bytes.
    """
    limit = broadcast_limit(df) if max_rows is None else max_rows
    most = int(df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))
    size = sum((F.coalesce(F.octet_length(col(c).cast("string")), F.lit(0)) + 8 for c in df.columns), F.lit(0).cast("bigint"))
    rows = df.limit(limit + 1).select(size.alias("size"))
    return rows.agg(((F.count("*") <= limit) & (F.coalesce(F.sum("size"), F.lit(0)) <= most)).alias("fits"))


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` is small enough to be copied to every executor (see :func:`broadcast_fit`)."""
    return broadcast_fit(df, max_rows).first()["fits"]


def bounded_broadcast(df: DataFrame, small: bool | None = None) -> DataFrame:
    """Hint ``df`` for broadcast only when it is proven small."""
    if small is None:
        small = fits_broadcast(df)
    return F.broadcast(df) if small else df


class Lookup:
    """A lookup table with its broadcast decision, made once."""

    def __init__(self, name: str, df: DataFrame, small: bool | None = None):
        self.name = name
        self.df = df
        self._small = small

    @property
    def small(self) -> bool:
        if self._small is None:
            self._small = fits_broadcast(self.df)
        return self._small


def enrich(
    df: DataFrame,
    lookup: Lookup | DataFrame,
    on: str,
    key: str,
    attrs: Mapping[str, str],
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Left-join lookup attributes onto ``df``.

    ``on`` is the feed column, ``key`` the lookup column; ``attrs`` maps
    lookup columns to the names they take in the output. Output names must
    not clash with existing columns (Spark resolves names case-insensitively,
    so ``Model`` clashes with ``model``): drop or rename first.
    """
    if isinstance(lookup, Lookup):
        dim, small = lookup.df, lookup.small
    else:
        dim, small = lookup, None
    lower = {c.lower() for c in df.columns}
    clash = [a for a in attrs.values() if a.lower() in lower]
    if clash:
        raise ValueError(f"lookup attributes clash with frame columns: {clash}")
    tmp = f"__lookup_key_{next(_counter)}"
    right = dim.select(col(key).alias(tmp), *[col(src).alias(dst) for src, dst in attrs.items()])
    right = bounded_broadcast(right, small)
    left_key = df[on] if "." not in on else col(on)
    cond = left_key.eqNullSafe(right[tmp]) if null_safe else (left_key == right[tmp])
    joined = df.join(right, cond, "left")
    return joined.drop(right[tmp])


Overrides = DataFrame | Mapping[str, Mapping[str, str]] | None


def overridden(df: DataFrame, key: str, rules: Overrides) -> DataFrame:
    """Force column values for listed key values, even over values that are there.

    ``rules`` maps key values to ``{column: value}``, or is a table of any length that has the key
    and, under the names of ``df``, the columns to set. A null there sets nothing, nor does a null key.
    A key listed twice takes the smallest value of each column.
    """
    if not isinstance(rules, DataFrame):
        return override_by_key(df, key, rules)
    names = [c for c in rules.columns if c != key]
    unknown = [c for c in names if c not in df.columns]
    if unknown:
        raise ValueError(f"overrides for columns that the frame doesn't have: {unknown}")
    once = rules.filter(col(key).isNotNull()).groupBy(col(key).alias("__override_key"))
    forced = bounded_broadcast(once.agg(*[F.min(col(c)).alias(f"__override_{c}") for c in names]))
    joined = df.join(forced, df[key] == forced["__override_key"], "left")
    changed = with_exact(joined, {c: F.coalesce(col(f"__override_{c}"), col(c)) for c in names})
    return changed.select(*[col(c) for c in df.columns])
