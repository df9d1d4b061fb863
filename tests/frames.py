"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

TABLES = (
    "commerce_feed", "campaign_event_feed", "asset_event_feed", "inline_extract", "injection_url_feed",
    "partner_map", "product_map", "geo_map", "locale_map", "price_map", "campaign_topic_map", "asset_code_map",
    "gated_download_feed", "vendor_quarterly_feed", "vendor_catalog_map",
)


def duck_rows(root: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalised(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, root: str, sql: str, rel_tol: float = 1e-9) -> None:
    """The Spark frame and the SQL give the same multiset of rows, column for column."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(root, sql)
    assert list(s_cols) == list(d_cols), f"columns differ:\n{s_cols}\n{d_cols}"
    a, b = normalised(s_rows), normalised(d_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        for cx, cy, name in zip(x, y, s_cols):
            if isinstance(cx, float) and isinstance(cy, float):
                assert math.isclose(cx, cy, rel_tol=rel_tol, abs_tol=1e-6), f"row {i} column {name}: {cx} != {cy}"
            else:
                assert cx == cy, f"row {i} column {name}: {cx!r} != {cy!r}\nspark {x}\nsql   {y}"
