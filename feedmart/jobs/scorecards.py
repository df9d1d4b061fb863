"""Reports that bring several feeds together. Each feed is summed before it meets another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.jobs import campaigns, commerce, inline
from feedmart.operators.deliveries import PERIOD, current_rows
from feedmart.operators.layout import col
from feedmart.operators.lookups import bounded_broadcast
from feedmart.sources.tables import Tables


def _sum(column: str, typ: str = "bigint") -> F.Column:
    return F.coalesce(F.sum(col(column)), F.lit(0)).cast(typ)


def campaign_commerce_lift(spark: SparkSession, root: str) -> DataFrame:
    """Shopping of subscribers who saw campaign banners in a month, beside that of the others.

    Both feeds are summed by month and subscriber first, so the marketplace subscriber's many rows are
    one row when they meet, and no commerce row counts twice.
    """
    tables = Tables(spark, root)
    period = F.col(PERIOD).cast("int").alias(PERIOD)
    shopped = current_rows(tables.feed("commerce_feed")).where("SubscriberId is not null").groupBy(period, "SubscriberId").agg(
        _sum("Logos_served").alias("logos_served"), _sum("Add_to_cart_qty").alias("cart_qty")
    )
    seen = current_rows(tables.feed("campaign_event_feed")).where("SubscriberId is not null").groupBy(period, "SubscriberId")
    exposed = seen.agg(F.sum("campaign_impressions").alias("shown")).where("shown > 0").select(PERIOD, "SubscriberId", F.lit(True).alias("exposed"))
    both = shopped.join(exposed, [PERIOD, "SubscriberId"], "left")
    sums = both.groupBy(PERIOD, F.coalesce("exposed", F.lit(False)).alias("exposed")).agg(
        F.count("*").alias("subscribers"), F.sum("logos_served").alias("logos_served"), F.sum("cart_qty").alias("cart_qty")
    )
    rate = F.when(F.col("logos_served") != 0, F.col("cart_qty") / F.col("logos_served"))
    return sums.withColumn("cart_rate", rate.cast("double"))


SCORES = {
    "logos_served": "bigint", "revenue": "decimal(18,2)", "campaign_impressions": "bigint", "click_throughs": "bigint",
    "asset_events": "bigint", "inline_impressions": "bigint", "inline_interactions": "bigint",
}


def partner_groups(partner_map: DataFrame) -> DataFrame:
    """The group of each partner that the lookup puts in exactly one."""
    groups = partner_map.where("partner_pre_aggregated is not null").groupBy(F.col("partner_pre_aggregated").alias("partner"))
    name = F.col("partner_name_aggregated")
    return groups.agg(F.min(name).alias("grouped"), F.max(name).alias("other")).where("grouped = other").select("partner", "grouped")


def partner_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Every partner group's month across commerce, campaigns, assets and inline content.

    A partner without a group, or with several, stands for itself.
    """
    tables = Tables(spark, root)

    def summed(rows: DataFrame, partner: str, **measures: str) -> DataFrame:
        sums = rows.where(col(partner).isNotNull()).groupBy(col(partner).alias("partner"), F.col(PERIOD).cast("int").alias(PERIOD))
        sums = sums.agg(*[F.sum(col(source)).alias(name) for name, source in measures.items()])
        return sums.select("partner", PERIOD, *[(F.col(c) if c in measures else F.lit(None)).cast(t).alias(c) for c, t in SCORES.items()])

    facts = summed(commerce.commerce_stage_rows(tables), "Partner (Pre-aggregated)", logos_served="Logos Served", revenue="Total Revenue")
    facts = facts.union(summed(campaigns.event_stage_rows(tables), "Partner Name", campaign_impressions="Impressions", click_throughs="Click Throughs"))
    facts = facts.union(summed(campaigns.asset_stage_rows(tables), "Partner Name", asset_events="eventcount"))
    facts = facts.union(summed(inline.inline_stage_rows(tables), "partner", inline_impressions="Impressions", inline_interactions="Interactions"))
    grouped = facts.join(bounded_broadcast(partner_groups(tables.lookup("partner_map").df)), "partner", "left")
    return grouped.groupBy(F.coalesce("grouped", "partner").alias("partner_group"), PERIOD).agg(*[_sum(c, t).alias(c) for c, t in SCORES.items()])
