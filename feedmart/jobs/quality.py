"""Curator reports across feeds: deliveries, calendar, lookup keys, unmapped values, quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.functions import filters, fiscal
from feedmart.operators.deliveries import FOLDER, PERIOD, TIME, current_rows, deliveries
from feedmart.operators.dedup import maybe_repeated
from feedmart.operators.layout import col
from feedmart.plans import campaigns
from feedmart.sources.tables import (
    DECLARED,
    FEED_COUNTRY,
    FEED_MEASURE,
    FEED_PARTNER,
    FEEDS,
    LOOKUP_KEYS,
    LOOKUPS,
    Tables,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def drop_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery of every feed, its period and size, and whether it is current."""
    tables = Tables(spark, root)
    per_feed = [deliveries(tables.feed(name)).withColumn("feed", F.lit(name)) for name in FEEDS]
    d = _union(per_feed)
    by_folder = Window.partitionBy("feed", FOLDER)
    later_folders = Window.partitionBy("feed").orderBy(PERIOD).rangeBetween(1, Window.unboundedFollowing)
    d = d.withColumn("__latest", F.max(TIME).over(by_folder)).withColumn("__later_min", F.min(TIME).over(later_folders))
    return d.select(
        "feed",
        FOLDER,
        TIME,
        F.col(PERIOD).cast("int"),
        F.col("rows").cast("bigint"),
        (F.col(TIME) == F.col("__latest")).alias("is_latest"),
        F.coalesce(F.col("__later_min") < F.col(TIME), F.lit(False)).alias("arrived_out_of_order"),
    )


def fiscal_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar facts and every label form for each delivered folder."""
    tables = Tables(spark, root)
    folders = _union([tables.feed(n).select(FOLDER) for n in FEEDS]).distinct()
    p = fiscal.load_period(F.col(FOLDER))
    fm, fy = fiscal.folder_month(F.col(FOLDER)), fiscal.folder_year(F.col(FOLDER))
    return folders.select(
        FOLDER,
        p.cast("int").alias(PERIOD),
        fy.alias("fiscal_year"),
        fm.alias("fiscal_month"),
        fiscal.calendar_year(fy, fm).alias("calendar_year"),
        fiscal.calendar_month(fm).alias("calendar_month"),
        fiscal.fiscal_label(p).alias("label"),
        fiscal.month_abbr(p).alias("month_abbr"),
        fiscal.month_name(p).alias("month_name"),
        fiscal.calendar_quarter(p).alias("calendar_quarter"),
        fiscal.fiscal_quarter(p).alias("fiscal_quarter"),
    )


def lookup_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lookup key values that are null or repeated, with their row and distinct-row counts."""
    tables = Tables(spark, root)
    frames = []
    for name, keys in LOOKUP_KEYS.items():
        df = tables.lookup(name).df
        whole = F.struct(*[col(c) for c in df.columns])
        for key in keys:
            g = df.groupBy(col(key).cast("string").alias("key_value")).agg(
                F.count(F.lit(1)).alias("rows"), F.countDistinct(whole).alias("distinct_rows")
            )
            g = g.filter(F.col("key_value").isNull() | (F.col("rows") > 1))
            frames.append(g.select(F.lit(name).alias("lookup"), F.lit(key).alias("key_column"), "key_value",
                                   F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint")))
    return _union(frames)


# White space of any script at either end.
_WS = r"(?U)^\s+|\s+$"
# Letters that case folding maps to another small letter, and what it maps them to.
_FOLDED = ("\u00b5\u017f\u0345\u03c2\u03d0\u03d1\u03d5\u03d6\u03f0\u03f1\u03f5\u1e9b\u1fbe", "\u03bcs\u03b9\u03c3\u03b2\u03b8\u03c6\u03c0\u03ba\u03c1\u03b5\u1e61\u03b9")


def _normalised(c):
    return F.translate(F.lower(F.regexp_replace(c, _WS, "")), *_FOLDED)


def unmapped_partner_report(spark: SparkSession, root: str) -> DataFrame:
    """Feed partner names the partner lookup does not know, with a normalised candidate key."""
    tables = Tables(spark, root)
    keys = tables.lookup("partner_map").df.select(F.col("partner_pre_aggregated").alias("__k")).filter(F.col("__k").isNotNull())
    known = keys.distinct()
    candidates = keys.distinct().groupBy(_normalised(F.col("__k")).alias("__norm")).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__k").alias("__cand")
    )
    frames = []
    for feed in ("commerce_feed", "campaign_event_feed", "inline_extract"):
        pc = FEED_PARTNER[feed]
        rows = current_rows(tables.feed(feed)).select(F.col(pc).alias("partner"), PERIOD).filter(F.col("partner").isNotNull())
        g = rows.groupBy("partner").agg(
            F.count(F.lit(1)).alias("rows"), F.min(PERIOD).alias("first_period"), F.max(PERIOD).alias("last_period")
        ).withColumn("feed", F.lit(feed))
        frames.append(g.join(known, g["partner"] == known["__k"], "left_anti"))
    g = _union(frames)
    g = g.join(candidates, _normalised(g["partner"]) == candidates["__norm"], "left")
    return g.select(
        "feed", "partner", F.col("rows").cast("bigint"),
        F.col("first_period").cast("int"), F.col("last_period").cast("int"),
        F.when(F.col("__n") == 1, F.col("__cand")).alias("candidate"),
    )


def unmapped_product_report(spark: SparkSession, root: str) -> DataFrame:
    """Feed part numbers missing from the product lookup, with traffic and an upper-case hint."""
    tables = Tables(spark, root)
    pns = tables.lookup("product_map").df.select(F.col("PN").alias("__pn")).filter(F.col("__pn").isNotNull()).distinct()
    frames = []
    for feed, pn_col, traffic in (("inline_extract", "pn", "inline_content_impressions"), ("injection_url_feed", "ClearMfPn", "Inj")):
        rows = current_rows(tables.feed(feed)).select(F.col(pn_col).alias("pn"), F.col(traffic).alias("__t"))
        g = rows.filter(F.col("pn").isNotNull()).groupBy("pn").agg(
            F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("__t"), F.lit(0)).cast("bigint").alias("traffic")
        ).withColumn("feed", F.lit(feed))
        frames.append(g.join(pns, g["pn"] == pns["__pn"], "left_anti"))
    g = _union(frames)
    upper = pns.select(F.col("__pn").alias("__up"), F.lit(True).alias("__hit"))
    g = g.join(upper, F.upper(g["pn"]) == upper["__up"], "left")
    return g.select("feed", "pn", F.col("rows").cast("bigint"), "traffic", F.coalesce(F.col("__hit"), F.lit(False)).alias("upper_match"))


def unmapped_country_report(spark: SparkSession, root: str) -> DataFrame:
    """Country spellings that find no region in the geo lookup (campaign countries after repair)."""
    tables = Tables(spark, root)
    geo = tables.lookup("geo_map").df.select(F.col("country_name").alias("__c")).filter(F.col("__c").isNotNull()).distinct()
    commerce = current_rows(tables.feed("commerce_feed")).select(F.lit("commerce_feed").alias("feed"), F.col("CountryName").alias("country"))
    inline = current_rows(tables.feed("inline_extract")).select(F.lit("inline_extract").alias("feed"), F.col("access_country_name").alias("country"))
    events = campaigns.event_stage(
        current_rows(tables.feed("campaign_event_feed")),
        *tables.lookups("campaign_topic_map", "geo_map", "partner_map"),
    ).select(F.lit("campaign_event_feed").alias("feed"), col("Country Name").alias("country"))
    rows = _union([commerce, events, inline]).filter(F.col("country").isNotNull())
    counts = rows.groupBy("feed", "country").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return counts.join(geo, counts["country"] == geo["__c"], "left_anti")


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries holding whole rows repeated within them, and how many extra copies."""
    tables = Tables(spark, root)
    frames = []
    for feed in FEEDS:
        df = tables.feed(feed)
        # Most rows are told apart by a hash; only those whose hash repeats are compared whole.
        counts = maybe_repeated(df).groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
        g = counts.groupBy(FOLDER, TIME).agg(
            F.count(F.lit(1)).cast("bigint").alias("repeated_rows"),
            F.sum(F.col("__n") - 1).cast("bigint").alias("extra_rows"),
        )
        frames.append(g.select(F.lit(feed).alias("feed"), FOLDER, TIME, "repeated_rows", "extra_rows"))
    return _union(frames)


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and period: rows, partnerless rows, internal-partner rows, empty countries."""
    tables = Tables(spark, root)
    frames = []
    for feed in FEEDS:
        rows = current_rows(tables.feed(feed))
        partner = col(FEED_PARTNER[feed])
        country = FEED_COUNTRY[feed]
        empty = F.sum(F.when(col(country) == "", 1).otherwise(0)) if country else F.lit(0)
        g = rows.groupBy(F.col(PERIOD).cast("int").alias(PERIOD)).agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.sum(F.when(partner.isNull(), 1).otherwise(0)).cast("bigint").alias("null_partner"),
            F.sum(F.when(filters.starts_with_any(partner, filters.INTERNAL_PREFIXES), 1).otherwise(0)).cast("bigint").alias("internal_partner"),
            empty.cast("bigint").alias("empty_country"),
        )
        frames.append(g.select(F.lit(feed).alias("feed"), PERIOD, "rows", "null_partner", "internal_partner", "empty_country"))
    return _union(frames)


def schema_check(df: DataFrame, declared: dict[str, str]) -> tuple[list[str], list[str], list[str]]:
    """(missing, mistyped, extra) columns of ``df`` against a declared schema, each sorted."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    missing = sorted(c for c in declared if c not in actual)
    mistyped = sorted(c for c in declared if c in actual and actual[c] != declared[c])
    extra = sorted(c for c in actual if c not in declared)
    return missing, mistyped, extra


class SchemaMismatch(ValueError):
    """A table does not match its declared columns and types."""


def require_schema(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` when it matches its declared schema; otherwise stop this load."""
    missing, mistyped, _ = schema_check(df, DECLARED[name])
    if missing or mistyped:
        raise SchemaMismatch(f"{name}: missing {missing}, mistyped {mistyped}")
    return df


def feed_schema_validation(spark: SparkSession, root: str) -> DataFrame:
    """Each table against its declared columns and types."""
    tables = Tables(spark, root)
    out = []
    for name in list(FEEDS) + list(LOOKUPS):
        missing, mistyped, extra = schema_check(tables.table(name), DECLARED[name])
        out.append((name, missing, mistyped, extra, not missing and not mistyped))
    schema = T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("missing", T.ArrayType(T.StringType())),
        T.StructField("mistyped", T.ArrayType(T.StringType())),
        T.StructField("extra", T.ArrayType(T.StringType())),
        T.StructField("ok", T.BooleanType()),
    ])
    return spark.createDataFrame(out, schema)


def restatement_diff(spark: SparkSession, root: str) -> DataFrame:
    """For folders delivered more than once: the latest delivery against the one before it."""
    tables = Tables(spark, root)
    frames = []
    for feed in FEEDS:
        df = tables.feed(feed)
        d = df.groupBy(FOLDER, TIME).agg(
            F.count(F.lit(1)).alias("__rows"), F.coalesce(F.sum(FEED_MEASURE[feed]), F.lit(0)).alias("__m")
        )
        w = Window.partitionBy(FOLDER).orderBy(F.col(TIME).desc())
        d = d.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") <= 2)
        later = d.filter(F.col("__rank") == 1).select(
            FOLDER, F.col(TIME).alias("later_time"), F.col("__rows").alias("later_rows"), F.col("__m").alias("later_measure")
        )
        earlier = d.filter(F.col("__rank") == 2).select(
            FOLDER, F.col(TIME).alias("earlier_time"), F.col("__rows").alias("earlier_rows"), F.col("__m").alias("earlier_measure")
        )
        j = earlier.join(later, FOLDER)
        frames.append(j.select(
            F.lit(feed).alias("feed"), FOLDER, "earlier_time", "later_time",
            F.col("earlier_rows").cast("bigint"), F.col("later_rows").cast("bigint"),
            F.col("earlier_measure").cast("bigint"), F.col("later_measure").cast("bigint"),
        ))
    return _union(frames)
