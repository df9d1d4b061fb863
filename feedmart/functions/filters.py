"""Row filters for the feeds.

The null policy is part of each filter's meaning, so it is spelled out in
every name: the internal-partner filter drops null partners, the
keep-null variant keeps them, and so on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.operators.layout import col

# Partner-name prefixes of internal and test accounts.
INTERNAL_PREFIXES = ("1W", "Dev Sandbox")
# Prefix of the internal test partners the injection and vendor feeds remove.
TEST_WORLD_PREFIX = "1World"
# Marker the extract puts in a program it wants checked by hand.
CHECK_MARKER = "PLEASE_CHECK"
# The single sandbox subscriber the asset feed removes.
SANDBOX_SUBSCRIBER = "Dev Sandbox // DEV"


def starts_with_any(c: Column, prefixes: Sequence[str]) -> Column:
    """True when ``c`` starts with one of ``prefixes`` (case-sensitive); null for null."""
    out = None
    for p in prefixes:
        term = c.startswith(p)
        out = term if out is None else (out | term)
    return out if out is not None else F.lit(False)


def require_value(df: DataFrame, name: str) -> DataFrame:
    """Keep rows whose ``name`` is not null."""
    return df.filter(col(name).isNotNull())


def exclude_prefix(df: DataFrame, name: str, prefixes: Sequence[str]) -> DataFrame:
    """Drop rows starting with any prefix; null values are dropped too."""
    return df.filter(~starts_with_any(col(name), prefixes))


def exclude_prefix_keep_null(df: DataFrame, name: str, prefixes: Sequence[str]) -> DataFrame:
    """Drop rows starting with any prefix; null values are kept."""
    c = col(name)
    return df.filter(c.isNull() | ~starts_with_any(c, prefixes))


def exclude_containing(df: DataFrame, name: str, text: str) -> DataFrame:
    """Drop rows containing ``text``; null values are dropped too."""
    return df.filter(~col(name).contains(text))


def exclude_value(df: DataFrame, name: str, value: str) -> DataFrame:
    """Drop rows equal to ``value``; null values are kept."""
    return df.filter(~col(name).eqNullSafe(F.lit(value)))


def keep_values(df: DataFrame, name: str, values: Sequence[str]) -> DataFrame:
    """Keep rows whose value is one of ``values``; null values are dropped."""
    return df.filter(col(name).isin(list(values)))


def audit_missing_names(
    df: DataFrame, name: str, metric: str, threshold: int, columns: Sequence[str]
) -> DataFrame:
    """Rows with a null ``name`` and ``metric`` strictly above ``threshold``, per row."""
    return df.filter(col(name).isNull() & (col(metric) > F.lit(threshold))).select(*[col(c) for c in columns])


def trace_rows(df: DataFrame, name: str, value: str) -> DataFrame:
    """Rows whose ``name`` equals ``value`` exactly, for spot checks."""
    return df.filter(col(name) == F.lit(value))


def purge_history(df: DataFrame, name: str, prefixes: Sequence[str]) -> DataFrame:
    """Apply :func:`exclude_prefix` to a whole history, old rows included."""
    return exclude_prefix(df, name, prefixes)
