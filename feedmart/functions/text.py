"""Text helpers for keys, prices and spreadsheet-safe labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def filled_key(cols: Sequence[Column | str], null_as: Sequence[str]) -> Column:
    """Concatenate parts with no separator, writing ``null_as[i]`` for a null part.

    The commerce price key writes a missing product type as ``nan`` and a
    missing version as nothing, so ``(null, 'Pro')`` gives ``nanPro``.
    """
    if len(cols) != len(null_as):
        raise ValueError("one null replacement per part")
    return F.concat(*[F.coalesce(_c(c).cast("string"), F.lit(n)) for c, n in zip(cols, null_as)])


def strict_key(cols: Sequence[Column | str]) -> Column:
    """Concatenate parts with no separator; any null part makes the key null."""
    return F.concat(*[_c(c).cast("string") for c in cols])


def parse_money(text: Column | str, *, lenient: bool = False) -> Column:
    """Parse money text such as ``$1,299.99`` to ``decimal(18,2)``.

    Unparseable text is an error unless ``lenient``, which yields null.
    """
    cleaned = F.translate(_c(text), "$,", "")
    if lenient:
        return cleaned.try_cast("decimal(18,2)")
    return cleaned.cast("decimal(18,2)")


def priced_revenue(qty: Column | str, price_text: Column | str, *, lenient: bool = False) -> Column:
    """Quantity times parsed unit price, exact; a null price gives null."""
    return (_c(qty).cast("decimal(20,0)") * parse_money(price_text, lenient=lenient)).cast("decimal(18,2)")


def guard_text(col: Column | str, style: str = "formula") -> Column:
    """Keep spreadsheets from reading a label such as ``01-Jul`` as a date.

    ``formula`` writes ``="01-Jul"``; ``apostrophe`` writes ``'01-Jul``.
    """
    c = _c(col)
    if style == "formula":
        return F.concat(F.lit('="'), c, F.lit('"'))
    if style == "apostrophe":
        return F.concat(F.lit("'"), c)
    raise ValueError(f"unknown guard style: {style}")


def unguard_text(col: Column | str) -> Column:
    """Remove every ``=`` and ``"`` (the inverse of the formula guard)."""
    return F.translate(_c(col), '="', "")


def pad_label(col: Column | str) -> Column:
    """Prepend one ``0`` to values shorter than six characters (``1-Jul`` -> ``01-Jul``).

    Unlike ``lpad`` this never truncates longer values.
    """
    c = _c(col)
    return F.when(F.length(c) < 6, F.concat(F.lit("0"), c)).otherwise(c)


def strip_leading(col: Column | str, chars: str) -> Column:
    """Strip any leading run of the characters in ``chars`` (a set, not a prefix)."""
    return F.ltrim(_c(col), F.lit(chars))


def strip_prefix(col: Column | str, prefix: str) -> Column:
    """Strip one exact leading ``prefix`` when present."""
    c = _c(col)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)

