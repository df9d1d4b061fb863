"""Commerce jobs: the monthly load, its audit, and reports over its rows.

Every job takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected on the driver except bounded metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions import fiscal
from feedmart.operators.deliveries import current_rows
from feedmart.operators.layout import col
from feedmart.plans import commerce
from feedmart.sources.tables import Tables

PERIOD = "load_period"
PARTNER = "Partner (Pre-aggregated)"
LOGOS = "Logos Served"


def commerce_rows(tables: Tables) -> DataFrame:
    return current_rows(tables.feed("commerce_feed"))


def commerce_stage_rows(tables: Tables) -> DataFrame:
    """Stage rows of every period's current delivery."""
    return commerce.stage(
        commerce_rows(tables), *tables.lookups("partner_map", "locale_map", "geo_map", "price_map")
    )


def commerce_monthly_load(spark: SparkSession, root: str) -> DataFrame:
    """The commerce report rows of every period (stage layout plus ``load_period``)."""
    return commerce_stage_rows(Tables(spark, root))


def commerce_bi_rows(spark: SparkSession, root: str) -> DataFrame:
    """The commerce dashboard rows of every period."""
    return commerce.bi(commerce_stage_rows(Tables(spark, root)))


def commerce_missing_partner_audit(spark: SparkSession, root: str) -> DataFrame:
    """High-traffic commerce rows with no partner, per row, before any filter."""
    return commerce.audit(commerce_rows(Tables(spark, root)))


def partner_month_sums(stage_rows: DataFrame) -> DataFrame:
    """Logos served per (partner, period); partial sums are combined map-side."""
    return stage_rows.groupBy(col(PARTNER).alias("partner"), col(PERIOD)).agg(
        F.sum(col(LOGOS)).alias("logos_served")
    )


def top_partners_by_impressions(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ten partners with most logos served per period (ties by partner text)."""
    sums = partner_month_sums(commerce_stage_rows(Tables(spark, root)))
    w = Window.partitionBy(PERIOD).orderBy(F.col("logos_served").desc_nulls_last(), F.col("partner").asc_nulls_last())
    ranked = sums.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select(
        F.col(PERIOD).cast("int"), F.col("rank").cast("int"), "partner", F.col("logos_served").cast("bigint")
    )


def _previous_period(p):
    return F.when(p % 100 == 1, (F.floor(p / 100) - 1) * 100 + 12).otherwise(p - 1).cast("int")


def month_over_month_change(spark: SparkSession, root: str) -> DataFrame:
    """Each partner's logos served against the immediately preceding fiscal month."""
    sums = partner_month_sums(commerce_stage_rows(Tables(spark, root)))
    prev = sums.select(
        F.col("partner").alias("__p"), F.col(PERIOD).alias("__prev_period"), F.col("logos_served").alias("__prev")
    )
    cur = sums.withColumn("__want", _previous_period(F.col(PERIOD)))
    joined = cur.join(
        prev, (cur["partner"] == prev["__p"]) & (cur["__want"] == prev["__prev_period"]), "left"
    )
    prev_sum = F.coalesce(F.col("__prev"), F.lit(0)).cast("bigint")
    change = (F.col("logos_served") - prev_sum).cast("bigint")
    return joined.select(
        "partner",
        F.col(PERIOD).cast("int"),
        F.col("logos_served").cast("bigint"),
        prev_sum.alias("prev_logos_served"),
        change.alias("change"),
        F.when(prev_sum == 0, F.lit(None)).otherwise(change / prev_sum).cast("double").alias("change_pct"),
    )


def impression_anomaly_flags(spark: SparkSession, root: str, min_periods: int = 6, z_limit: float = 3.0) -> DataFrame:
    """Partner-months whose logos served are more than three deviations from the partner's mean."""
    sums = partner_month_sums(commerce_stage_rows(Tables(spark, root)))
    stats = sums.groupBy("partner").agg(
        F.count(F.lit(1)).alias("__n"),
        F.avg("logos_served").alias("mean"),
        F.stddev_pop("logos_served").alias("std"),
    ).filter(F.col("__n") >= min_periods)
    joined = sums.join(stats, "partner")
    z = F.when(F.col("std") == 0, F.lit(None)).otherwise((F.col("logos_served") - F.col("mean")) / F.col("std"))
    return joined.select(
        "partner",
        F.col(PERIOD).cast("int"),
        F.col("logos_served").cast("bigint"),
        F.col("mean").cast("double"),
        F.col("std").cast("double"),
        z.cast("double").alias("z"),
        (z.isNotNull() & (F.abs(z) > z_limit)).alias("flagged"),
    )


def price_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Product keys with cart activity, how many found a price, and their revenue."""
    stage_rows = commerce_stage_rows(Tables(spark, root))
    carts = stage_rows.filter(col("Add to Cart Qty w/ Multiplier") > 0)
    return carts.groupBy(col("Concat")).agg(
        F.count(F.lit(1)).alias("cart_rows"),
        F.count(col("Unit Price")).alias("priced_rows"),
        F.sum(col("Total Revenue")).cast("decimal(18,2)").alias("revenue"),
    )


def approx_distinct_subscribers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct subscribers per period (HyperLogLog++, mergeable and order-free)."""
    rows = commerce_rows(Tables(spark, root))
    return rows.groupBy(F.col(PERIOD).cast("int").alias(PERIOD)).agg(
        F.approx_count_distinct("SubscriberId", rsd).cast("double").alias("subscribers")
    )


def approx_logos_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of logos served per row, per period and program."""
    stage_rows = commerce_stage_rows(Tables(spark, root)).filter(col(LOGOS).isNotNull())
    q = F.percentile_approx(col(LOGOS), [0.5, 0.9, 0.99], accuracy)
    agg = stage_rows.groupBy(col(PERIOD), col("Program")).agg(q.alias("__q"))
    return agg.select(
        F.col(PERIOD).cast("int"),
        "Program",
        F.col("__q")[0].cast("bigint").alias("p50"),
        F.col("__q")[1].cast("bigint").alias("p90"),
        F.col("__q")[2].cast("bigint").alias("p99"),
    )


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows reporting an earlier fiscal quarter than the folder they came in."""
    rows = commerce_rows(Tables(spark, root))
    p = F.col(PERIOD)
    folder_year = fiscal.period_year(p)
    folder_q = F.ceil(fiscal.period_month(p) / 3)
    row_q = F.regexp_extract(F.col("FiscalQuarter"), r"^Q([1-4])$", 1)
    row_q = F.when(row_q == "", F.lit(None)).otherwise(row_q.cast("int"))
    late = (F.col("FiscalYear") < folder_year) | ((F.col("FiscalYear") == folder_year) & (row_q < folder_q))
    picked = rows.filter(F.col("FiscalYear").isNotNull() & row_q.isNotNull() & late)
    return picked.groupBy(p.cast("int").alias(PERIOD), "FiscalYear", "FiscalQuarter").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.coalesce(F.sum("Logos_served"), F.lit(0)).cast("bigint").alias("logos_served"),
    )


def missing_partner_fill(spark: SparkSession, root: str) -> DataFrame:
    """For subscribers with partnerless rows, the partner their other rows carry most."""
    rows = commerce_rows(Tables(spark, root))
    counts = rows.groupBy("SubscriberId", "partner").agg(F.count(F.lit(1)).alias("n"))
    per_sub = counts.groupBy("SubscriberId").agg(
        F.sum(F.when(F.col("partner").isNull(), F.col("n")).otherwise(0)).alias("null_rows"),
        F.min(F.when(F.col("partner").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("partner").alias("p")))).alias("best"),
    )
    return per_sub.filter(F.col("null_rows") > 0).select(
        "SubscriberId",
        F.col("null_rows").cast("bigint"),
        F.col("best.p").alias("filled_partner"),
        F.coalesce(-F.col("best.neg"), F.lit(0)).cast("bigint").alias("support"),
    )
