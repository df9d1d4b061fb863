"""Campaign jobs: event and asset loads, audits and curator reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions import repair
from feedmart.jobs import feeds
from feedmart.operators.deliveries import current_rows, delivered_periods
from feedmart.operators.layout import col
from feedmart.operators.lookups import bounded_broadcast, broadcast_limit
from feedmart.plans import campaigns
from feedmart.sources.tables import Tables

PERIOD = "load_period"


def event_rows(tables: Tables) -> DataFrame:
    return current_rows(tables.feed("campaign_event_feed"))


def event_stage_rows(tables: Tables) -> DataFrame:
    return campaigns.event_stage(
        event_rows(tables), *tables.lookups("campaign_topic_map", "geo_map", "partner_map")
    )


def campaign_event_monthly_load(spark: SparkSession, root: str) -> DataFrame:
    """Campaign-event report rows of every period (stage layout plus ``load_period``)."""
    return event_stage_rows(Tables(spark, root))


def campaign_event_bi_rows(spark: SparkSession, root: str) -> DataFrame:
    """Campaign-event dashboard rows of every period, country aliases restated."""
    return campaigns.restate_history(campaigns.event_bi(event_stage_rows(Tables(spark, root))))


def campaign_event_missing_partner_audit(spark: SparkSession, root: str) -> DataFrame:
    """Campaign-event rows over 1000 impressions with no partner name, per row."""
    return campaigns.event_audit(event_rows(Tables(spark, root)))


def campaign_country_repair(spark: SparkSession, root: str) -> DataFrame:
    """Each (registered, access) country pair and the country name it is repaired to."""
    rows = event_rows(Tables(spark, root)).filter(F.col("partner_name").isNotNull())
    pairs = rows.groupBy("registered_country", "country").agg(F.count(F.lit(1)).alias("rows"))
    return pairs.select(
        "registered_country",
        "country",
        repair.repaired_country(F.col("registered_country"), F.col("country")).alias("repaired"),
        "rows",
    )


def campaign_name_resolution(spark: SparkSession, root: str) -> DataFrame:
    """What the campaign lookup resolves each event campaign name to."""
    tables = Tables(spark, root)
    names = event_rows(tables).filter(F.col("campaignname").isNotNull()).groupBy("campaignname").agg(
        F.count(F.lit(1)).alias("rows")
    )
    dim = tables.lookup("campaign_topic_map").df.filter(F.col("campaign_name").isNotNull())
    entries = dim.groupBy(F.col("campaign_name").alias("__name")).agg(
        F.count(F.lit(1)).alias("__matches"),
        F.min("true_name").alias("__true"),
        F.min("campaign_topic").alias("__topic"),
    )
    joined = names.join(bounded_broadcast(entries), names["campaignname"] == entries["__name"], "left")
    matches = F.coalesce(F.col("__matches"), F.lit(0)).cast("bigint")
    resolved = (
        F.when(matches == 0, F.col("campaignname"))
        .when(matches == 1, repair.prefer_mapped_name(F.col("campaignname"), F.col("__true")))
        .otherwise(F.lit(None))
    )
    return joined.select(
        "campaignname",
        F.col("rows").cast("bigint"),
        matches.alias("matches"),
        resolved.alias("resolved"),
        F.when(matches == 1, F.col("__topic")).alias("topic"),
    )


def approx_top_campaigns(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Campaigns holding at least ``share`` of their month's campaign impressions.

    Computed exactly in one aggregation (combined map-side), which is within
    any error bound a heavy-hitter sketch would allow.
    """
    feed = Tables(spark, root).feed("campaign_event_feed")
    rows = current_rows(feed)
    # Totals hold one row per delivered period, so the period count bounds them.
    small_totals = len(delivered_periods(feed)) <= broadcast_limit(feed)
    sums = rows.groupBy(PERIOD, "campaignname").agg(
        F.coalesce(F.sum("campaign_impressions"), F.lit(0)).alias("impressions")
    )
    totals = sums.groupBy(F.col(PERIOD).alias("__p")).agg(F.sum("impressions").alias("__total"))
    with_total = sums.join(bounded_broadcast(totals, small_totals), sums[PERIOD] == F.col("__p"))
    hit = with_total.filter(
        F.col("campaignname").isNotNull() & (F.col("impressions") >= F.lit(share) * F.col("__total"))
    )
    return hit.select(F.col(PERIOD).cast("int"), "campaignname", F.col("impressions").cast("bigint"))


def asset_rows(tables: Tables) -> DataFrame:
    return current_rows(tables.feed("asset_event_feed"))


def asset_stage_rows(tables: Tables) -> DataFrame:
    return campaigns.asset_stage(
        asset_rows(tables), *tables.lookups("campaign_topic_map", "asset_code_map")
    )


def asset_event_monthly_load(spark: SparkSession, root: str) -> DataFrame:
    """Asset-event report rows of every period (stage layout plus ``load_period``)."""
    return asset_stage_rows(Tables(spark, root))


def asset_event_bi_rows(spark: SparkSession, root: str) -> DataFrame:
    """Asset-event dashboard rows of every period."""
    return campaigns.asset_bi(asset_stage_rows(Tables(spark, root)))


def asset_code_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Download keys that found no asset code, with their rows and events."""
    stage_rows = asset_stage_rows(Tables(spark, root)).filter(col("Asset Code").isNull())
    return stage_rows.groupBy("d").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("eventcount"), F.lit(0)).cast("bigint").alias("events"),
    )


def gated_download_load(spark: SparkSession, root: str) -> DataFrame:
    """The history of gated-content downloads after loading every period, topic ids without their node prefix."""
    return feeds.gated_download_load(Tables(spark, root).table("gated_download_feed"), spark)
