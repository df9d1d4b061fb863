"""Loads of the feeds shaped like the inline extract, each with its side outputs.

Every load takes the feed table as delivered (with ``drop_folder`` and
``drop_time``), keeps each folder's latest delivery, and writes into a
:class:`~feedmart.plans.runner.FeedStore`: the raw history partitions of
the delivered periods, the tab-separated stage files, and the BI history or
BI table. The returned frame is read back from what was written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators import layout as L
from feedmart.operators.deliveries import current_rows, current_rows_and_periods, delivered_periods, feed_columns
from feedmart.operators.layout import col
from feedmart.plans import inline, injection, runner
from feedmart.plans.runner import FeedStore
from feedmart.session import run_dir
from feedmart.sources.history import PeriodTable
from feedmart.sources.tables import Tables

PERIOD = "load_period"


def _store(spark: SparkSession, name: str, store: FeedStore | None) -> FeedStore:
    return store or FeedStore(spark, run_dir(spark, name))


def _ordered(df: DataFrame, first: Sequence[str] = (PERIOD,)) -> DataFrame:
    rest = [c for c in df.columns if c not in first]
    return df.select(*[col(c) for c in first], *[col(c) for c in rest])


def device_recommendation_load(feed: DataFrame, tables: Tables, store: FeedStore | None = None) -> DataFrame:
    """Device recommendations: period, partner account, product category; whole history published."""
    store = _store(tables.spark, "device_recommendations", store)
    cur, periods = current_rows_and_periods(feed)
    rows = inline.device_stage(cur, *tables.lookups("partner_map", "product_map"))
    runner.load(store, rows, periods, bi_view=lambda h: h)
    return L.project_layout(store.raw.read(), [(PERIOD, "int"), *inline.DEVICE_LAYOUT])


def console_logo_load(feed: DataFrame, tables: Tables, store: FeedStore | None = None) -> DataFrame:
    """Console logos: fiscal year and month parts, catalogue model; whole history published."""
    store = _store(tables.spark, "console_logos", store)
    cur, periods = current_rows_and_periods(feed)
    rows = inline.console_stage(cur, tables.lookup("product_map"))
    runner.load(store, rows, periods, bi_view=lambda h: h)
    return L.project_layout(store.raw.read(), [(PERIOD, "int"), *inline.CONSOLE_LAYOUT])


def os_campaign_joined(feed: DataFrame, tables: Tables) -> DataFrame:
    return inline.os_joined(current_rows(feed), *tables.lookups("partner_map", "product_map"))


def os_campaign_load(feed: DataFrame, tables: Tables, store: FeedStore | None = None) -> tuple[DataFrame, DataFrame]:
    """OS campaign: stage, raw history and BI table; returns (history, missing-partner audit)."""
    store = _store(tables.spark, "os_campaign", store)
    joined, periods = os_campaign_joined(feed, tables), delivered_periods(feed)
    runner.load(store, inline.os_stage(joined), periods, bi_view=inline.os_bi)
    audit = PeriodTable(store.spark, f"{store.root}/missing_partners")
    audit.replace_periods(inline.os_audit(joined), periods)
    return L.project_layout(store.raw.read(), [(PERIOD, "int"), *inline.OS_STAGE_LAYOUT]), audit.read()


def os_campaign_bi_history(feed: DataFrame, tables: Tables, store: FeedStore | None = None) -> DataFrame:
    """The OS-campaign BI table derived from its whole raw history, published as CSV with BOM."""
    store = _store(tables.spark, "os_campaign", store)
    history, _ = os_campaign_load(feed, tables, store)
    return inline.os_bi(history)


def xis_injection_load(feed: DataFrame, tables: Tables, store: FeedStore | None = None) -> DataFrame:
    """Injected content: catalogue model, partner account; test-world and null partners leave the whole history."""
    store = _store(tables.spark, "xis_injection", store)
    cur, periods = current_rows_and_periods(feed)
    rows = inline.xis_stage(cur, *tables.lookups("partner_map", "product_map"))
    runner.load(
        store, rows, periods, history_view=inline.xis_purge, bi_view=inline.xis_bi, export_history=True, purge=inline.xis_keep(),
    )
    return L.project_layout(inline.xis_purge(store.raw.read()), [(PERIOD, "int"), *inline.XIS_STAGE_LAYOUT])


def ar_interaction_load(feed: DataFrame, tables: Tables, store: FeedStore | None = None) -> DataFrame:
    """AR interactions: region, category and model with defaults; BI history appended per period."""
    store = _store(tables.spark, "ar_interactions", store)
    cur, periods = current_rows_and_periods(feed)
    rows = inline.ar_stage(cur, *tables.lookups("geo_map", "product_map"))
    runner.load(store, rows, periods, bi_own=inline.ar_bi)
    return L.project_layout(store.raw.read(), [(PERIOD, "int"), *inline.AR_STAGE_LAYOUT])


def ar_interaction_bi_history(feed: DataFrame, tables: Tables, store: FeedStore | None = None) -> DataFrame:
    """The AR BI history (lookup attributes dropped, label added), published as CSV with BOM."""
    store = _store(tables.spark, "ar_interactions", store)
    ar_interaction_load(feed, tables, store)
    return L.project_layout(store.bi.read(), [(PERIOD, "int"), *inline.AR_BI_LAYOUT])


def ar_url_load(feed: DataFrame, spark: SparkSession, store: FeedStore | None = None) -> DataFrame:
    """Part-number URLs: raw history per period and an appended BI history, nothing deduplicated."""
    store = _store(spark, "ar_urls", store)
    cur, periods = current_rows_and_periods(feed)
    rows = inline.ar_url_stage(cur)
    runner.load(store, rows, periods, bi_own=lambda s: s, write_stage_files=True)
    return L.project_layout(store.raw.read(), [(PERIOD, "int"), *inline.AR_URL_LAYOUT])


def banner_injection_load(feed: DataFrame, spark: SparkSession, store: FeedStore | None = None) -> DataFrame:
    """A sponsor's banner injections: fiscal ``Year`` stamped, every column passed through."""
    store = _store(spark, "banner_injection", store)
    cur, periods = current_rows_and_periods(feed)
    rows = injection.banner_stage(cur)
    runner.load(store, rows, periods, bi_own=injection.banner_bi)
    return _ordered(store.raw.read())


def banner_injection_bi_history(feed: DataFrame, spark: SparkSession, store: FeedStore | None = None) -> DataFrame:
    """The banner BI history: ``MonthNum``, label third, ``inj``; published as CSV with BOM."""
    store = _store(spark, "banner_injection", store)
    banner_injection_load(feed, spark, store)
    bi = store.bi.read()
    stage_cols = [c for c in injection.banner_bi(banner_injection_load_columns(feed)).columns]
    return bi.select(*[col(c) for c in stage_cols])


def banner_injection_load_columns(feed: DataFrame) -> DataFrame:
    """An empty frame with the banner stage columns, for ordering the BI history."""
    return injection.banner_stage(feed.limit(0).withColumn(PERIOD, F.lit(0)))


def _pass_through(name: str, stage_fn, feed: DataFrame, spark: SparkSession, store: FeedStore | None) -> DataFrame:
    store = _store(spark, name, store)
    cur, periods = current_rows_and_periods(feed)
    rows = stage_fn(cur)
    runner.load(store, rows, periods, bi_view=lambda h: h)
    order = [c for c in stage_fn(feed.limit(0).withColumn(PERIOD, F.lit(0))).columns]
    history = store.raw.read()
    return history.select(*[col(c) if c in history.columns else F.lit(None).alias(c) for c in order])


def publisher_feed_load(feed: DataFrame, spark: SparkSession, store: FeedStore | None = None) -> DataFrame:
    """Publisher feed: fiscal year stamped, all columns passed through, whole history published."""
    return _pass_through("publisher_feed", inline.publisher_stage, feed, spark, store)


def store_review_load(feed: DataFrame, spark: SparkSession, store: FeedStore | None = None) -> DataFrame:
    """Store reviews: fiscal year stamped, impressions renamed, whole history published."""
    return _pass_through("store_reviews", inline.store_review_stage, feed, spark, store)


def sis_feed_load(feed: DataFrame, spark: SparkSession, store: FeedStore | None = None) -> DataFrame:
    """A feed taken exactly as delivered into its history and BI table."""
    return _pass_through("sis_feed", inline.sis_stage, feed, spark, store)


def ficon_feed_load(feed: DataFrame, spark: SparkSession, store: FeedStore | None = None) -> DataFrame:
    """Feature-icon feed: mobile column dropped, appended to its history (no BI table)."""
    store = _store(spark, "ficon_feed", store)
    cur, periods = current_rows_and_periods(feed)
    rows = inline.ficon_stage(cur)
    runner.load(store, rows, periods)
    return _ordered(store.raw.read())


def finder_event_load(feed: DataFrame, spark: SparkSession, store: FeedStore | None = None) -> DataFrame:
    """Product-finder events projected to eleven columns and appended to their history."""
    store = _store(spark, "finder_events", store)
    cur, periods = current_rows_and_periods(feed)
    rows = inline.finder_stage(cur)
    runner.load(store, rows, periods)
    return L.project_layout(store.raw.read(), [(PERIOD, "int"), *inline.FINDER_LAYOUT])


def append_batches(batches: Sequence[DataFrame], spark: SparkSession, store: FeedStore | None = None) -> DataFrame:
    """Append period batches whose columns differ into one history, matching columns by name.

    Each batch replaces its own periods; old partitions keep the columns
    they were written with and read the new ones as null. The result lists
    columns in order of first appearance.
    """
    store = _store(spark, "drifting_feed", store)
    order: list[str] = [PERIOD]
    for batch in batches:
        periods = delivered_periods(batch)
        rows = current_rows(batch)
        rows = rows.select(col(PERIOD).cast("int").alias(PERIOD), *[col(c) for c in feed_columns(rows)])
        store.raw.replace_periods(rows, periods)
        order += [c for c in rows.columns if c not in order]
    history = store.raw.read()
    return history.select(*[col(c) for c in order])


def gated_download_load(feed: DataFrame, spark: SparkSession, store: FeedStore | None = None) -> DataFrame:
    """Gated-content downloads: stage, raw history and an own BI history per period."""
    from feedmart.plans import campaigns

    store = _store(spark, "gated_downloads", store)
    cur, periods = current_rows_and_periods(feed)
    rows = campaigns.gated_stage(cur)
    runner.load(store, rows, periods, bi_own=campaigns.gated_bi)
    return L.project_layout(store.raw.read(), [(PERIOD, "int"), *campaigns.GATED_LAYOUT])


def vendor_quarterly_load(feed: DataFrame, catalogue: DataFrame, spark: SparkSession, store: FeedStore | None = None) -> DataFrame:
    """A vendor's quarterly report: raw history per period, whole history published."""
    from feedmart.operators.lookups import Lookup

    store = _store(spark, "vendor_quarterly", store)
    cur, periods = current_rows_and_periods(feed)
    rows = inline.vendor_quarterly_stage(cur, Lookup("vendor_catalogue", catalogue))
    runner.load(store, rows, periods, bi_view=lambda h: h)
    return L.project_layout(store.raw.read(), [(PERIOD, "int"), *inline.VENDOR_LAYOUT])
