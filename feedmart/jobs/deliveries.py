"""Reports on deliveries: the history as of any of them, and where their rows went."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions import filters, fiscal, repair, text
from feedmart.jobs import commerce as commerce_jobs
from feedmart.jobs.runs import LOADS, Curation, _load_feed
from feedmart.operators.deliveries import FOLDER, PERIOD, TIME, current_rows, with_period
from feedmart.operators.layout import col
from feedmart.operators.lookups import Lookup, Overrides, bounded_broadcast, enrich, overridden
from feedmart.plans import commerce
from feedmart.plans.runner import FeedStore
from feedmart.session import run_dir, saved
from feedmart.sources.tables import Tables

COMMERCE_LOOKUPS = ("partner_map", "locale_map", "geo_map", "price_map")


def commerce_as_of(spark: SparkSession, root: str, moment: dt.datetime) -> DataFrame:
    """The commerce history as it stood at ``moment``: each folder from its latest delivery by then."""
    tables = Tables(spark, root)
    landed = tables.feed("commerce_feed").filter(F.col(TIME) <= F.lit(moment))
    return commerce.stage(current_rows(landed), *tables.lookups(*COMMERCE_LOOKUPS))


def history_as_of_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the commerce history after each delivery, in one scan of the feed.

    Every delivery is loaded and summed once. A delivery adds its sums and takes off those of the one
    that it replaces, so the history after any delivery is a running sum over a row per delivery.
    """
    tables = Tables(spark, root)
    feed = with_period(tables.feed("commerce_feed"))
    rows = commerce.stage(feed, *tables.lookups(*COMMERCE_LOOKUPS), keep=(FOLDER, TIME))
    sums = rows.groupBy(FOLDER, TIME).agg(
        F.count("*").alias("row_count"), F.sum(col("Logos Served")).alias("logos_served"), F.sum(col("Total Revenue")).alias("total_revenue"),
    )
    each = feed.select(FOLDER, TIME).distinct().join(sums, [FOLDER, TIME], "left")
    earlier = Window.partitionBy(FOLDER).orderBy(TIME)
    by_then = Window.orderBy(TIME).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    measures = ("row_count", "logos_served", "total_revenue")
    gained = each.select(
        FOLDER, TIME, F.when(F.row_number().over(earlier) == 1, 1).otherwise(0).alias("periods"),
        *[(F.coalesce(m, F.lit(0)) - F.coalesce(F.lag(m).over(earlier), F.lit(0))).alias(m) for m in measures],
    )
    types = {"total_revenue": "decimal(18,2)"}
    return gained.select(FOLDER, TIME, *[F.sum(m).over(by_then).cast(types.get(m, "bigint")).alias(m) for m in ("periods", *measures)])


@dataclass(frozen=True)
class Fate:
    """What a feed's load does to the number of its rows.

    ``drops`` are its filters in order, each by the name of its count; a null condition drops.
    ``keys`` are the lookups it joins: lookup table, key column there, key of the feed's row.
    """

    feed: str
    drops: Sequence[tuple[str, Column]]
    keys: Sequence[tuple[str, str, Column]]


def _fates() -> tuple[Fate, ...]:
    partner = col("partner")
    country = repair.repaired_country(col("registered_country"), col("country"))
    return (
        Fate("commerce_feed", (
            ("no_partner", partner.isNotNull()),
            ("internal", ~filters.starts_with_any(partner, filters.INTERNAL_PREFIXES)),
            ("flagged", ~col("Program").contains(filters.CHECK_MARKER)),
        ), (
            ("partner_map", "partner_pre_aggregated", partner), ("locale_map", "Lcid", col("Lcid")), ("geo_map", "country_name", col("CountryName")),
            ("price_map", "concat", text.filled_key([col("Level_1"), col("Level_2")], ["nan", ""])),
        )),
        Fate("campaign_event_feed", (("no_partner", col("partner_name").isNotNull()),), (
            ("campaign_topic_map", "campaign_name", col("campaignname")), ("geo_map", "country_name", country), ("partner_map", "partner_pre_aggregated", col("partner_name")),
        )),
        Fate("asset_event_feed", (("internal", ~col("SubscriberName").eqNullSafe(F.lit(filters.SANDBOX_SUBSCRIBER))),), (
            ("campaign_topic_map", "Asset", col("Asset")), ("asset_code_map", "Concat", text.strict_key([col("DownloadType"), col("Asset")])),
        )),
        Fate("inline_extract", (), (
            ("partner_map", "partner_pre_aggregated", partner), ("product_map", "PN", col("pn")), ("geo_map", "country_name", col("access_country_name")),
        )),
    )


REASONS = ("superseded", "no_partner", "internal", "flagged")


def reconciled(feed: DataFrame, fate: Fate, lookups: Mapping[str, Lookup]) -> DataFrame:
    """Where a feed's rows went, for each period: one pass that joins no lookup rows, only their numbers.

    A row counts under the first filter that drops it. A kept row counts as often as its keys are
    listed in the lookups.
    """
    latest = feed.groupBy(col(FOLDER).alias("__folder")).agg(F.max(TIME).alias("__latest"))
    rows = feed.join(bounded_broadcast(latest), feed[FOLDER] == F.col("__folder"))
    reason = F.when(F.col(TIME) < F.col("__latest"), "superseded")
    for name, keeps in fate.drops:
        reason = reason.when(~F.coalesce(keeps, F.lit(False)), name)
    rows = rows.select(fiscal.load_period(F.col(FOLDER)).cast("int").alias(PERIOD), reason.alias("reason"), *[k.alias(f"k{i}") for i, (_, _, k) in enumerate(fate.keys)])
    times = F.lit(1).cast("long")
    for i, (table, key, _) in enumerate(fate.keys):
        listed = lookups[table].df.groupBy(col(key)).agg(F.count("*").alias("n"))
        rows = enrich(rows, Lookup(table, listed, lookups[table].small), f"k{i}", key, {"n": f"n{i}"})
        times = times * F.coalesce(F.col(f"n{i}"), F.lit(1))
    kept = F.col("reason").isNull()
    counts = [F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    sums = rows.groupBy(PERIOD).agg(F.count("*").alias("delivered"), *counts, F.coalesce(F.sum(F.when(kept, times)), F.lit(0)).alias("loaded"), F.count_if(kept).alias("kept"))
    return sums.select(F.lit(fate.feed).alias("feed"), PERIOD, "delivered", *REASONS, (F.col("loaded") - F.col("kept")).alias("added_by_lookups"), "loaded")


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered row of the main feeds: superseded, dropped by which rule, repeated by lookups, or loaded."""
    tables, fates = Tables(spark, root), _fates()
    lookups = {x.name: x for x in tables.lookups(*{t: None for fate in fates for t, _, _ in fate.keys})}
    out = None
    for fate in fates:
        found = reconciled(tables.feed(fate.feed), fate, lookups)
        out = found if out is None else out.unionByName(found)
    return out


def restate_commerce(spark: SparkSession, root: str, overrides: Overrides, store: FeedStore) -> DataFrame:
    """Load all commerce periods again with partner names given by hand; what each period gains.

    The histories in ``store`` are loaded first if they don't exist; the dashboards' export is written
    once, with the restated rows. Every period of the raw and the
    dashboard history is replaced by its restated rows. The counts before are those of the history as
    it was.
    """
    tables, load, folder = Tables(spark, root), LOADS[0], run_dir(spark, "restatement")
    if not store.raw.exists():
        _load_feed(tables, store, load, None, stage_files=False, publish=False)
    current = commerce_jobs.commerce_rows(tables)

    def counted(suffix: str, rows: DataFrame) -> DataFrame:
        history = store.raw.read().groupBy(PERIOD).agg(F.count("*").alias(f"rows_{suffix}"), F.sum(col("Logos Served")).alias(f"logos_{suffix}"))
        audit = commerce.audit(rows).groupBy(PERIOD).agg(F.count("*").alias(f"audit_{suffix}"))
        return saved(history.join(audit, PERIOD, "full"), folder, suffix)

    before = counted("before", current)
    _load_feed(tables, store, load, None, stage_files=False, curation=Curation({load.feed: overrides}))
    after = counted("after", overridden(current, load.override_key, overrides))
    periods = current.select(F.col(PERIOD).cast("int").alias(PERIOD)).distinct()
    found = periods.join(before, PERIOD, "left").join(after, PERIOD, "left")
    names = [f"{what}_{when}" for what in ("rows", "logos", "audit") for when in ("before", "after")]
    return found.select(PERIOD, *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names])


def subscriber_override_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Restate the commerce history with the partners that nameless subscribers have in their other rows."""
    found = commerce_jobs.missing_partner_fill(spark, root).select("SubscriberId", F.col("filled_partner").alias("partner"))
    folder = run_dir(spark, "overrides")
    overrides = saved(found.where("SubscriberId is not null and partner is not null"), folder, "partners")
    return restate_commerce(spark, root, overrides, FeedStore(spark, f"{folder}/commerce_feed"))
