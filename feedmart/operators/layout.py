"""Projections: select, rename, drop and stamp columns by exact name.

Report headers contain spaces, ``?``, ``/``, ``#`` and ``(``, so every name
is quoted before Spark sees it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """Column reference that is safe for any header text."""
    return F.col("`" + name.replace("`", "``") + "`")


Layout = Sequence[tuple[str, str]]
"""An output layout: ordered ``(header, spark type)`` pairs."""


def layout_names(layout: Layout) -> list[str]:
    return [n for n, _ in layout]


def project_layout(df: DataFrame, columns: Sequence[str] | Layout) -> DataFrame:
    """Select and order report columns; a missing column is an error.

    A layout given as ``(name, type)`` pairs also casts each column, so that
    histories built from many months union without type conflicts.
    """
    missing = [c if isinstance(c, str) else c[0] for c in columns if (c if isinstance(c, str) else c[0]) not in df.columns]
    if missing:
        raise KeyError(f"columns missing from the frame: {missing}")
    out = []
    for c in columns:
        if isinstance(c, str):
            out.append(col(c))
        else:
            name, typ = c
            out.append(col(name).cast(typ).alias(name))
    return df.select(*out)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all at once (``a->b, b->a`` swaps); names not present are ignored."""
    return df.select(*[col(c).alias(mapping.get(c, c)) for c in df.columns])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove exactly the named columns (exact case; others with similar names stay)."""
    drop = set(names)
    return df.select(*[col(c) for c in df.columns if c not in drop])


def add_constants(df: DataFrame, values: Mapping[str, object], types: Mapping[str, str] | None = None) -> DataFrame:
    """Add or overwrite columns with constant values (``''``, ``0``, a sponsor name)."""
    types = types or {}
    cols = {}
    for name, v in values.items():
        lit = F.lit(v)
        if name in types:
            lit = lit.cast(types[name])
        cols[name] = lit
    return with_exact(df, cols)


def copy_column(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Show one value under a second name."""
    return with_exact(df, {dst: col(src)})


def with_exact(df: DataFrame, cols: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns matching names exactly, keeping column order.

    ``withColumn`` matches names case-insensitively and would silently
    replace ``Month`` when asked for ``month``; this only replaces an exact
    match and appends anything new.
    """
    existing = df.columns
    out = [cols[c].alias(c) if c in cols else col(c) for c in existing]
    out += [cols[c].alias(c) for c in cols if c not in existing]
    return df.select(*out)


def stamp_period(df: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Add or overwrite period columns (fiscal year, labels) computed from the period."""
    return with_exact(df, fields)


def insert_at(df: DataFrame, index: int, name: str, value: Column) -> DataFrame:
    """Insert a column at a position, as report layouts place a label third."""
    cols = [col(c) for c in df.columns if c != name]
    cols.insert(index, value.alias(name))
    return df.select(*cols)
