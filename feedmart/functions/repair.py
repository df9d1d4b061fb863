"""Conditional value repairs.

Rule values (subscriber overrides, country aliases, defaults) are
parameters; the defaults below are the curated lists the reports use.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.operators.layout import col

# Country spellings rewritten to the geo lookup's canonical names.
COUNTRY_ALIASES = {
    "Russia": "Russian Federation",
    "Korea, South": "Korea South",
    "South Korea": "Korea South",
}
# Access country that forces the registered country to its long name.
USA_CODE = "USA"
USA_NAME = "United States"
# Lookup sentinel meaning "no better campaign name".
NO_BETTER_NAME = "xxx"
# Placeholder for lookups that found nothing.
UNMAPPED = "Unmapped"
OTHER = "Other"


def override_by_key(
    df: DataFrame, key: str, overrides: Mapping[str, Mapping[str, str]] | None
) -> DataFrame:
    """Force column values for listed key values, even over non-null values.

    ``overrides`` maps a key value to ``{column: value}``. An empty or
    ``None`` mapping leaves the frame unchanged. The rule list is expected
    to be short (a curated list), so it compiles to one ``CASE`` per column.
    """
    if not overrides:
        return df
    targets: dict[str, list[tuple[str, str]]] = {}
    for k, cols in overrides.items():
        for c, v in cols.items():
            targets.setdefault(c, []).append((k, v))
    keycol = col(key)
    changes = {}
    for c, pairs in targets.items():
        expr = None
        for k, v in pairs:
            expr = F.when(keycol == F.lit(k), F.lit(v)) if expr is None else expr.when(keycol == F.lit(k), F.lit(v))
        changes[c] = expr.otherwise(col(c))
    return df.withColumns(changes)


def fill_from_column(c: Column, fallback: Column) -> Column:
    """``c``, or ``fallback`` where ``c`` is null."""
    return F.coalesce(c, fallback)


def override_when(c: Column, condition: Column, value: str) -> Column:
    """``value`` wherever ``condition`` holds (null condition counts as false), else ``c``."""
    return F.when(condition, F.lit(value)).otherwise(c)


def canonicalize_values(c: Column, aliases: Mapping[str, str] = COUNTRY_ALIASES) -> Column:
    """Rewrite exact alias spellings to their canonical value."""
    if not aliases:
        return c
    expr = None
    for src, dst in aliases.items():
        expr = F.when(c == F.lit(src), F.lit(dst)) if expr is None else expr.when(c == F.lit(src), F.lit(dst))
    return expr.otherwise(c)


def repaired_country(registered: Column, access: Column, aliases: Mapping[str, str] = COUNTRY_ALIASES) -> Column:
    """Campaign-event country repair, in its fixed order.

    The registered country falls back to the access country, an access
    country of ``USA`` then forces ``United States`` whatever was there,
    and finally alias spellings become canonical names.
    """
    filled = fill_from_column(registered, access)
    usa = override_when(filled, access == F.lit(USA_CODE), USA_NAME)
    return canonicalize_values(usa, aliases)


def default_unmapped(c: Column, default: str = UNMAPPED) -> Column:
    """``default`` where a lookup attribute is null (unmatched or null in the lookup)."""
    return F.coalesce(c, F.lit(default))


def prefer_mapped_name(original: Column, mapped: Column, sentinel: str = NO_BETTER_NAME) -> Column:
    """The lookup's name unless it is null or ``sentinel``; otherwise the original."""
    return F.coalesce(F.nullif(mapped, F.lit(sentinel)), original)


def value_if_positive(value: Column, qty: Column) -> Column:
    """``value`` where ``qty > 0``, otherwise null."""
    return F.when(qty > 0, value)
