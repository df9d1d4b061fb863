"""Injection feeds: sponsor banner injections and injected product URLs.

Banner injections pass through with the fiscal year stamped; their BI
history renames the month number and adds the label. Injected URLs keep
one row per (manufacturer, part number) across all months: the first ever
seen wins, history over a new month and, within a month, the earlier row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions import fiscal
from feedmart.operators import layout as L
from feedmart.operators.dedup import keep_first
from feedmart.operators.layout import col
from feedmart.plans import inline
from feedmart.plans.runner import FeedStore
from feedmart.sources import files

PERIOD = "load_period"


def banner_stage(feed: DataFrame) -> DataFrame:
    """Banner-injection rows: ``Year`` = fiscal year (added or overwritten), all else passed through."""
    df = inline.stamp_year(feed, "Year", after="Month")
    rest = [c for c in df.columns if c not in (PERIOD, "drop_folder", "drop_time")]
    return df.select(col(PERIOD).cast("int").alias(PERIOD), *[col(c) for c in rest])


def banner_bi(stage_rows: DataFrame) -> DataFrame:
    """Banner BI rows: ``Month`` -> ``MonthNum``, label ``Month`` placed third, ``Inj`` -> ``inj``."""
    df = L.rename_columns(stage_rows, {"Month": "MonthNum", "Inj": "inj"})
    cols = [c for c in df.columns if c != PERIOD]
    df = df.select(col(PERIOD), *[col(c) for c in cols])
    return L.insert_at(df, 3, "Month", fiscal.fiscal_label(col(PERIOD)))


URL_LAYOUT: L.Layout = [
    ("mfr_name", "string"),
    ("Sponsor", "string"),
    ("ClearMfPn", "string"),
    ("access_country_name", "string"),
    ("requested_language", "string"),
    ("partner_name", "string"),
    ("Url", "string"),
    ("template", "string"),
    ("inj", "bigint"),
]
URL_KEYS = ("mfr_name", "ClearMfPn")
ORDER = ("row_file", "row_index")


def with_table_position(feed: DataFrame) -> DataFrame:
    """Add the row's position in the table: file name and row index within the file.

    Parquet row indexes survive splitting a file across tasks, so this is
    the delivered order however the scan is parallelised.
    """
    meta = F.col("_metadata")
    return feed.withColumn("row_file", meta.getField("file_name")).withColumn("row_index", meta.getField("row_index"))


def url_stage(feed: DataFrame) -> DataFrame:
    """Injected-URL stage rows, undeduplicated, with their table position."""
    df = L.rename_columns(feed, {"Inj": "inj"})
    return L.project_layout(df, [(PERIOD, "int"), *URL_LAYOUT, ("row_file", "string"), ("row_index", "bigint")])


def url_history(stage_rows: DataFrame) -> DataFrame:
    """First row per (manufacturer, part number) by period, then table position."""
    return keep_first(stage_rows, list(URL_KEYS), [PERIOD, *ORDER])


def url_merge(history: DataFrame, new_stage: DataFrame) -> DataFrame:
    """Rows of a new period whose key is not in the history yet, first per key."""
    first = url_history(new_stage)
    keys = history.select(*[col(k).alias(f"__h_{k}") for k in URL_KEYS]).distinct()
    cond = None
    for k in URL_KEYS:
        term = first[k].eqNullSafe(keys[f"__h_{k}"])
        cond = term if cond is None else cond & term
    return first.join(keys, cond, "left_anti")


def load_urls(store: FeedStore, stage_rows: DataFrame, periods: list[int], stage_files: bool = True) -> None:
    """Load some periods of injected URLs, in whatever order periods arrive.

    Stage rows are kept undeduplicated. A key belongs to the first period that
    has it, so a loaded period can take keys from later ones, or give them
    back: the history is worked out anew from the earliest loaded period on.
    """
    stage = FeedStore(store.spark, store.root + "/stage_rows")
    stage.raw.replace_periods(stage_rows, periods)
    staged = stage.raw.read()
    if stage_files:
        files.write_stage(staged.filter(F.col(PERIOD).isin(periods)).drop(*ORDER), store.stage_path, partition_by=PERIOD, compressed=True)
    since = min(periods)
    later = staged.filter(F.col(PERIOD) >= since)
    affected = {*periods, *(p for p in stage.raw.periods() if p >= since)}
    if store.raw.exists():
        first = url_merge(store.raw.read().filter(F.col(PERIOD) < since), later)
    else:
        first = url_history(later)
    store.raw.replace_periods(first, affected)
