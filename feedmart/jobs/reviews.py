"""Reviews over whole histories: a vendor's quarters, campaign topics, and programs at storefronts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions import fiscal
from feedmart.jobs import campaigns, commerce
from feedmart.operators.deliveries import PERIOD, current_rows
from feedmart.operators.layout import col
from feedmart.operators.lookups import Lookup
from feedmart.plans import campaigns as campaign_plans
from feedmart.plans import inline
from feedmart.session import run_dir, saved
from feedmart.sources.tables import Tables


def _sum(column: str) -> Column:
    return F.coalesce(F.sum(col(column)), F.lit(0)).cast("bigint")


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part / whole).cast("double")


# ---------------------------------------------------------------- vendor quarters

FEATURE_USES = inline.VENDOR_MEASURES[inline.VENDOR_MEASURES.index("video_play"):]


def vendor_review(rows: DataFrame) -> DataFrame:
    """Reach, engagement and growth of each calendar quarter: in total, by business unit and by category.

    ``rows`` are a vendor's quarterly rows. They are summed by partner once, and the three levels are
    built from those sums. A missing business unit or category is a group of its own. Partners with
    equal impressions rank by name. Sums without any value are 0.
    """
    unit, category, quarter = "business_unit", "category", "index"
    month = fiscal.month_start(PERIOD)
    uses = sum((F.coalesce(col(c), F.lit(0)) for c in FEATURE_USES), F.lit(0))
    facts = rows.select(
        (F.year(month) * 4 + F.quarter(month) - 1).alias(quarter), col("Business Unit").alias(unit), col("Category").alias(category),
        "partner", F.col("inline_content_impressions").alias("impressions"), F.col("inline_content_interactions").alias("interactions"), uses.alias("feature_uses"),
    )
    measures = ("impressions", "interactions", "feature_uses")
    facts = facts.groupBy(quarter, unit, category, "partner").agg(*[_sum(m).alias(m) for m in measures])
    levels = facts.groupingSets(
        [[quarter, "partner"], [quarter, unit, "partner"], [quarter, unit, category, "partner"]], quarter, unit, category, "partner"
    ).agg(
        F.when(F.grouping(category) == 0, "category").when(F.grouping(unit) == 0, "unit").otherwise("total").alias("level"),
        *[F.sum(m).alias(m) for m in measures],
    )
    first = F.min(F.struct((-F.col("impressions")).alias("less"), F.col("partner").alias("name")))
    groups = levels.groupBy(quarter, "level", unit, category).agg(first["name"].alias("top_partner"), *[F.sum(m).alias(m) for m in measures])
    before = Window.partitionBy("level", unit, category).orderBy(quarter).rangeBetween(-1, -1)
    groups = groups.withColumn("prev_impressions", F.coalesce(F.sum("impressions").over(before), F.lit(0)))
    shown, prev = F.col("impressions"), F.col("prev_impressions")
    return groups.select(
        F.concat(F.floor(F.col(quarter) / 4).cast("string"), F.lit("-Q"), (F.col(quarter) % 4 + 1).cast("string")).alias("quarter"),
        "level", unit, category, *measures, _ratio(F.col("interactions"), shown).alias("interaction_rate"),
        "prev_impressions", _ratio(shown - prev, prev).alias("growth"), "top_partner",
    )


def vendor_quarterly_review(spark: SparkSession, root: str) -> DataFrame:
    """A vendor's business review of every quarter delivered (see :func:`vendor_review`)."""
    tables = Tables(spark, root)
    catalogue = tables.table("vendor_catalog_map").withColumnsRenamed({"model_no": "Model #", "business_unit": "Business unit"})
    rows = current_rows(tables.table("vendor_quarterly_feed"))
    return vendor_review(inline.vendor_quarterly_stage(rows, Lookup("vendor_catalogue", catalogue)))


# ---------------------------------------------------------------- campaign topics

FUNNEL = ("impressions", "click_throughs", "contacts", "asset_events", "downloads")


def topic_funnel(events: DataFrame, assets: DataFrame, downloads: DataFrame) -> DataFrame:
    """Each topic's month from banner impression to click, asset use and gated download.

    The three loads are summed by month, topic and partner before they meet, so none repeats another's
    rows and a topic with most of the traffic is small by then. A missing topic is a topic of its own;
    a missing partner isn't counted as one. Sums without any value are 0.
    """
    def summed(rows: DataFrame, topic: str, partner: str, **measures: str) -> DataFrame:
        sums = rows.groupBy(F.col(PERIOD).cast("int").alias(PERIOD), col(topic).alias("topic"), col(partner).alias("partner"))
        sums = sums.agg(*[_sum(source).alias(name) for name, source in measures.items()])
        return sums.select(PERIOD, "topic", "partner", *[F.col(m) if m in measures else F.lit(0).cast("bigint").alias(m) for m in FUNNEL])

    facts = summed(events, "Campaign Topic", "Partner Name", impressions="Impressions", click_throughs="Click Throughs", contacts="Contact Us")
    facts = facts.union(summed(assets, "Asset Topic", "Partner Name", asset_events="eventcount"))
    facts = facts.union(summed(downloads, "topic_name", "partner_name", downloads="download"))
    partners = facts.groupBy(PERIOD, "topic", "partner").agg(*[F.sum(m).alias(m) for m in FUNNEL])
    topics = partners.groupBy(PERIOD, "topic").agg(*[F.sum(m).alias(m) for m in FUNNEL], F.count("partner").alias("partners"))
    return topics.withColumn("click_rate", _ratio(F.col("click_throughs"), F.col("impressions")))


def campaign_topic_funnel(spark: SparkSession, root: str) -> DataFrame:
    """The funnel of every campaign topic and month delivered (see :func:`topic_funnel`)."""
    tables = Tables(spark, root)
    downloads = campaign_plans.gated_stage(current_rows(tables.table("gated_download_feed")))
    return topic_funnel(campaigns.event_stage_rows(tables), campaigns.asset_stage_rows(tables), downloads)


# ---------------------------------------------------------------- storefronts

def live_spans(months: DataFrame, latest: int | None) -> DataFrame:
    """Runs of consecutive fiscal months in which a program served logos at a subscriber.

    ``months`` has one row per subscriber, program and ``load_period`` with its ``logos_served``; months
    without logos end a span. ``latest`` is the newest period loaded: a span that ends earlier has stopped.
    """
    who = ["subscriber_id", "program"]
    live = months.where("logos_served > 0").withColumn("index", fiscal.month_index(PERIOD))
    place = F.row_number().over(Window.partitionBy(*who).orderBy("index"))
    # Months that follow one another stay equally far from their place in the order.
    spans = live.withColumn("run", F.col("index") - place).groupBy(*who, "run").agg(
        F.min("index").alias("first"), F.max("index").alias("last"), F.sum("logos_served").cast("bigint").alias("logos_served")
    )
    ended = F.lag("last").over(Window.partitionBy(*who).orderBy("first"))
    last = fiscal.index_period("last")
    return spans.withColumn("gap_months", (F.col("first") - ended - 1).cast("bigint")).select(
        *who, fiscal.index_period("first").alias("first_period"), last.alias("last_period"),
        (F.col("last") - F.col("first") + 1).cast("bigint").alias("months"), "logos_served", "gap_months",
        (last < F.lit(latest)).alias("stopped"),
    )


def storefront_live_spans(spark: SparkSession, root: str) -> DataFrame:
    """When each program went live, paused and stopped at each subscriber's storefront.

    The commerce rows are summed by month first and kept, so the feed is read once and the marketplace
    subscriber has no more rows than there are months and programs.
    """
    rows = commerce.commerce_stage_rows(Tables(spark, root))
    months = rows.groupBy(col("Subscriber ID").alias("subscriber_id"), col("Program").alias("program"), F.col(PERIOD).cast("int").alias(PERIOD))
    months = saved(months.agg(_sum(commerce.LOGOS).alias("logos_served")), run_dir(spark, "storefronts"), "months")
    latest = months.agg(F.max(PERIOD)).first()[0]
    return live_spans(months.where("subscriber_id is not null"), latest)
