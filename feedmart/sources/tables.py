"""The feed and lookup tables, their declared schemas and a loader.

Tables are Parquet, one per name, under a root folder. Every column is a
nullable string unless declared otherwise here; feeds also carry the
delivery bookkeeping ``drop_folder`` and ``drop_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.lookups import Lookup, broadcast_fit

_DELIVERY = {"drop_folder": "string", "drop_time": "timestamp"}


def _schema(spec: str, delivery: bool) -> dict[str, str]:
    out: dict[str, str] = {}
    for item in spec.split(","):
        item = item.strip()
        if not item:
            continue
        name, _, typ = item.partition(":")
        out[name.strip()] = (typ or "string").strip()
    if delivery:
        out.update(_DELIVERY)
    return out


# Declared columns and Spark types of each feed, in table order.
FEEDS: dict[str, dict[str, str]] = {
    "commerce_feed": _schema(
        "Program, FiscalYear:int, FiscalQuarter, partner, SubscriberId, Lcid:bigint, CountryName, Region,"
        " CrossSell_Manufacturer, Level_1, Level_2, Level_3, Level_4, ActionContext, Logos_served:bigint,"
        " Hover_impression:bigint, Hover_rate:double, View_details:bigint, Add_to_cart:bigint,"
        " Add_to_cart_qty:bigint, Add_to_cart_qty_base:bigint",
        True,
    ),
    "campaign_event_feed": _schema(
        "SubscriberId, partner_name, registered_country, registered_url, country, campaignname, banner_size,"
        " LanguageName, campaign_impressions:bigint, click_through:bigint, contact_us:bigint, buy_now:bigint,"
        " click_within:bigint",
        True,
    ),
    "asset_event_feed": _schema(
        "SubscriberName, DownloadType, Asset, TopicId, TopicName, TopicSource, ParentTopicName, Level2Name,"
        " EventCount:bigint",
        True,
    ),
    "inline_extract": _schema(
        "month:int, mfr_name, pn, model, partner, program, access_country_name, requested_language,"
        " inline_content_impressions:bigint, inline_content_viewport:bigint, inline_content_interactions:bigint,"
        " impression_w_interaction_all:bigint, Url",
        True,
    ),
    "injection_url_feed": _schema(
        "mfr_name, Sponsor, ClearMfPn, access_country_name, requested_language, partner_name, Url, template,"
        " Inj:bigint",
        True,
    ),
}

# Declared columns and Spark types of each lookup.
LOOKUPS: dict[str, dict[str, str]] = {
    "partner_map": _schema("partner_pre_aggregated, partner_name_aggregated, partner_type, account_type", False),
    "product_map": _schema("PN, Product, Model", False),
    "geo_map": _schema("country_name, region_name", False),
    "locale_map": _schema("Lcid:bigint", False),
    "price_map": _schema("concat, price", False),
    "campaign_topic_map": _schema("Asset, campaign_name, campaign_topic, true_name", False),
    "asset_code_map": _schema("Concat, downloadtype, code", False),
}

# The key column(s) each lookup is joined on.
LOOKUP_KEYS: dict[str, tuple[str, ...]] = {
    "partner_map": ("partner_pre_aggregated",),
    "product_map": ("PN",),
    "geo_map": ("country_name",),
    "locale_map": ("Lcid",),
    "price_map": ("concat",),
    "campaign_topic_map": ("Asset", "campaign_name"),
    "asset_code_map": ("Concat",),
}

# Each feed's partner column, country column and main measure.
FEED_PARTNER = {
    "commerce_feed": "partner",
    "campaign_event_feed": "partner_name",
    "asset_event_feed": "SubscriberName",
    "inline_extract": "partner",
    "injection_url_feed": "partner_name",
}
FEED_COUNTRY = {
    "commerce_feed": "CountryName",
    "campaign_event_feed": "country",
    "asset_event_feed": None,
    "inline_extract": "access_country_name",
    "injection_url_feed": "access_country_name",
}
FEED_MEASURE = {
    "commerce_feed": "Logos_served",
    "campaign_event_feed": "campaign_impressions",
    "asset_event_feed": "EventCount",
    "inline_extract": "inline_content_impressions",
    "injection_url_feed": "Inj",
}

DECLARED: dict[str, dict[str, str]] = {**FEEDS, **LOOKUPS}


class Tables:
    """Loads tables by name from a root folder, each scan built once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = {}
        self._lookups: dict[str, Lookup] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def feed(self, name: str, with_position: bool = False) -> DataFrame:
        """A feed table, spread over the cluster.

        A scan that yields fewer partitions than the cluster has cores (a
        small extract in one file or row group) is rebalanced round-robin so
        the rest of the plan runs in parallel; large multi-file feeds are left
        as scanned. ``with_position`` adds each row's place in the table
        (file name and row index), which must be read before any rebalance.
        """
        if name not in FEEDS:
            raise KeyError(f"unknown feed: {name}")
        key = f"{name}#pos" if with_position else f"{name}#feed"
        if key not in self._frames:
            df = self.table(name)
            if with_position:
                meta = F.col("_metadata")
                df = df.withColumn("row_file", meta.getField("file_name")).withColumn("row_index", meta.getField("row_index"))
            cores = self.spark.sparkContext.defaultParallelism
            if df.rdd.getNumPartitions() < cores:
                df = df.repartition(cores)
            self._frames[key] = df
        return self._frames[key]

    def lookup(self, name: str) -> Lookup:
        if name not in LOOKUPS:
            raise KeyError(f"unknown lookup: {name}")
        if name not in self._lookups:
            self._lookups[name] = Lookup(name, self.table(name))
        return self._lookups[name]

    def lookups(self, *names: str) -> list[Lookup]:
        """Several lookups, their sizes checked together in one job."""
        found = [self.lookup(n) for n in names]
        unchecked = [lk for lk in found if lk._small is None]
        if unchecked:
            checks = None
            for i, lk in enumerate(unchecked):
                c = broadcast_fit(lk.df).withColumn("i", F.lit(i))
                checks = c if checks is None else checks.unionByName(c)
            for row in checks.collect():
                unchecked[row["i"]]._small = row["fits"]
        return found
