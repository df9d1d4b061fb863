"""Inline-content and injection jobs: loads with their histories, and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.jobs import feeds
from feedmart.operators import layout as L
from feedmart.operators.deliveries import current_rows, delivered_periods
from feedmart.operators.layout import col
from feedmart.plans import inline, injection, runner
from feedmart.session import run_dir
from feedmart.sources import files
from feedmart.sources.tables import Tables

PERIOD = "load_period"


def period_first(df: DataFrame, layout: L.Layout) -> DataFrame:
    return L.project_layout(df, [(PERIOD, "int"), *layout])


def inline_rows(tables: Tables) -> DataFrame:
    return current_rows(tables.feed("inline_extract"))


def inline_stage_rows(tables: Tables) -> DataFrame:
    return inline.inline_stage(
        inline_rows(tables), *tables.lookups("partner_map", "product_map", "geo_map")
    )


def inline_content_monthly_load(spark: SparkSession, root: str) -> DataFrame:
    """Inline-content report rows of every period (stage layout plus ``load_period``)."""
    return inline_stage_rows(Tables(spark, root))


def inline_content_bi_history(spark: SparkSession, root: str) -> DataFrame:
    """Load every period into a fresh raw and BI history and return the BI history.

    Each period's BI partition is replaced from that period's stage rows, and
    the BI history is published as CSV with byte-order mark.
    """
    tables = Tables(spark, root)
    store = runner.FeedStore(spark, run_dir(spark, "inline_content"))
    stage_rows = inline_stage_rows(tables)
    periods = delivered_periods(tables.feed("inline_extract"))
    runner.load(store, stage_rows, periods, bi_own=inline.inline_bi)
    return period_first(store.bi.read(), inline.INLINE_BI_LAYOUT)


def inline_engagement_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, interactions and interaction rate per period, category and region."""
    rows = inline_stage_rows(Tables(spark, root))
    agg = rows.groupBy(col(PERIOD), col("Category"), col("Region")).agg(
        F.coalesce(F.sum("Impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.sum("Interactions"), F.lit(0)).cast("bigint").alias("interactions"),
        F.coalesce(F.sum("Interacted"), F.lit(0)).cast("bigint").alias("interacted"),
    )
    rate = F.when(F.col("impressions") == 0, F.lit(None)).otherwise(F.col("interactions") / F.col("impressions"))
    return agg.select(
        F.col(PERIOD).cast("int"), "Category", "Region", "impressions", "interactions", "interacted",
        rate.cast("double").alias("rate"),
    )


def xis_injection_monthly_load(spark: SparkSession, root: str) -> DataFrame:
    """Injected-content loads of every period: stage files, raw history (purged), BI table."""
    tables = Tables(spark, root)
    return feeds.xis_injection_load(tables.feed("inline_extract"), tables)


def xis_injection_bi_history(spark: SparkSession, root: str) -> DataFrame:
    """The injected-content BI table derived from the purged raw history."""
    return inline.xis_bi(xis_injection_monthly_load(spark, root))


def url_stage_rows(tables: Tables) -> DataFrame:
    feed = tables.feed("injection_url_feed", with_position=True)
    return injection.url_stage(current_rows(feed))


def injection_url_history(spark: SparkSession, root: str) -> DataFrame:
    """One injected URL per (manufacturer, part number), the first ever seen.

    Stage rows of each period are written undeduplicated; the history holds
    each key in the period it was first seen, and is exported as CSV with
    byte-order mark.
    """
    tables = Tables(spark, root)
    store = runner.FeedStore(spark, run_dir(spark, "injection_urls"))
    injection.load_urls(store, url_stage_rows(tables), delivered_periods(tables.feed("injection_url_feed")))
    history = store.raw.read()
    files.export_csv(history.drop(*injection.ORDER), store.history_export_path)
    return history.select(
        "mfr_name", "ClearMfPn", F.col(PERIOD).cast("int"), "Sponsor", "access_country_name",
        "requested_language", "partner_name", "Url", "template", F.col("inj").cast("bigint"),
    )


def vendor_quarterly_load(spark: SparkSession, root: str) -> DataFrame:
    """The history of a vendor's quarterly rows for USA and Canada, with the attributes of its catalogue."""
    tables = Tables(spark, root)
    catalogue = tables.table("vendor_catalog_map").withColumnsRenamed({"model_no": "Model #", "business_unit": "Business unit"})
    return feeds.vendor_quarterly_load(tables.table("vendor_quarterly_feed"), catalogue, spark)
