"""Runs: a monthly run from a run date, a full backfill, delivery-ordered loads, exports.

A monthly run loads one period of every feed; a backfill loads every
delivered period of every feed in one job per output, with the same result
as loading month by month, since each period is computed from its own
delivery and written to its own partition.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.functions.fiscal import Period
from feedmart.jobs.quality import SchemaMismatch, require_schema
from feedmart.operators.deliveries import FOLDER, TIME, current_rows_and_periods
from feedmart.operators import layout as L
from feedmart.operators.layout import col
from feedmart.operators.lookups import Overrides, overridden
from feedmart.plans import campaigns, commerce, injection, inline, runner
from feedmart.plans.runner import FeedStore
from feedmart.session import keep_files_open, run_dir, saved
from feedmart.sources import files
from feedmart.sources.history import DeliveryLedger, PeriodTable
from feedmart.sources.tables import Tables

PERIOD = "load_period"
# A delivery waiting to be loaded is put down in files of at least this many rows.
DELIVERY_FILE_ROWS = 10_000
log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedLoad:
    """How one feed table is loaded: its stage plan, BI plan and main measure."""

    feed: str
    stage: Callable[[DataFrame, Tables], DataFrame]
    bi: Callable[[DataFrame], DataFrame] | None
    measure: str
    lookups: tuple[str, ...]
    audit: Callable[[DataFrame], DataFrame] | None = None
    override_key: str | None = None


@dataclass(frozen=True)
class Curation:
    """What people add to a run by hand.

    ``overrides`` holds, by feed, values forced for listed subscribers (see ``lookups.overridden``);
    ``sponsor`` is the campaign sponsor named in the asset dashboard.
    """

    overrides: Mapping[str, Overrides] = field(default_factory=dict)
    sponsor: str = ""


def _commerce(rows: DataFrame, t: Tables) -> DataFrame:
    return commerce.stage(rows, *t.lookups("partner_map", "locale_map", "geo_map", "price_map"))


def _events(rows: DataFrame, t: Tables) -> DataFrame:
    return campaigns.event_stage(rows, *t.lookups("campaign_topic_map", "geo_map", "partner_map"))


def _assets(rows: DataFrame, t: Tables) -> DataFrame:
    return campaigns.asset_stage(rows, *t.lookups("campaign_topic_map", "asset_code_map"))


def _inline(rows: DataFrame, t: Tables) -> DataFrame:
    return inline.inline_stage(rows, *t.lookups("partner_map", "product_map", "geo_map"))


def _urls(rows: DataFrame, t: Tables) -> DataFrame:
    return injection.url_stage(rows)


# The monthly loads, in run order.
LOADS: tuple[FeedLoad, ...] = (
    FeedLoad("commerce_feed", _commerce, commerce.bi, "Logos Served",
             ("partner_map", "locale_map", "geo_map", "price_map"), commerce.audit, "SubscriberId"),
    FeedLoad("campaign_event_feed", _events, campaigns.event_bi, "Impressions",
             ("campaign_topic_map", "geo_map", "partner_map"), campaigns.event_audit, "SubscriberId"),
    FeedLoad("asset_event_feed", _assets, campaigns.asset_bi, "eventcount", ("campaign_topic_map", "asset_code_map")),
    FeedLoad("inline_extract", _inline, inline.inline_bi, "Impressions", ("partner_map", "product_map", "geo_map")),
    FeedLoad("injection_url_feed", _urls, None, "inj", ()),
)

_SUMMARY = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField(PERIOD, T.IntegerType()),
    T.StructField("stage_rows", T.LongType()),
    T.StructField("measure", T.LongType()),
])


def _feed_frame(tables: Tables, load: FeedLoad) -> DataFrame:
    require_schema(tables.table(load.feed), load.feed)
    for name in load.lookups:
        require_schema(tables.lookup(name).df, name)
    return tables.feed(load.feed, with_position=load.feed == "injection_url_feed")


# Views applied to a raw history before it is exported as a spreadsheet working copy.
EXPORT_VIEWS: dict[str, Callable[[DataFrame], DataFrame]] = {"asset_event_feed": campaigns.asset_export_view}


def _load_feed(
    tables: Tables, store: FeedStore, load: FeedLoad, folders: list[str] | None, export: bool = False,
    stage_files: bool = True, curation: Curation = Curation(), publish: bool = True,
) -> list[int]:
    """Write one feed's outputs for the given folders (all when ``None``); return the periods written."""
    feed = _feed_frame(tables, load)
    if folders is not None:
        feed = feed.filter(F.col(FOLDER).isin(folders))
    return load_feed(tables, store, load, feed, export, stage_files, curation, publish)


def load_feed(
    tables: Tables, store: FeedStore, load: FeedLoad, feed: DataFrame, export: bool = False,
    stage_files: bool = True, curation: Curation = Curation(), publish: bool = True,
) -> list[int]:
    """Write the outputs of the deliveries in ``feed``; return the periods written.

    ``export`` also writes the whole raw history as a spreadsheet working copy; ``stage_files``
    writes the tab-separated stage hand-off of each period. ``publish=False`` leaves the dashboards'
    export to a later load of the same periods.
    """
    rows, periods = current_rows_and_periods(feed)
    if not periods:
        return []
    if load.override_key:
        rows = overridden(rows, load.override_key, curation.overrides.get(load.feed))
    stage_rows = load.stage(rows, tables)
    if load.audit is not None and stage_files:
        PeriodTable(store.spark, f"{store.root}/missing_partners").replace_periods(load.audit(rows), periods)
    if load.feed == "injection_url_feed":
        injection.load_urls(store, stage_rows, periods, stage_files)
        if export:
            files.export_csv(store.raw.read().drop(*injection.ORDER), store.history_export_path)
        return periods
    restate = campaigns.restate_history if load.feed == "campaign_event_feed" else None
    own = partial(load.bi, sponsor=curation.sponsor) if load.feed == "asset_event_feed" else load.bi
    runner.load(
        store, stage_rows, periods, bi_own=own, bi_publish=restate,
        export_history=export, history_view=EXPORT_VIEWS.get(load.feed), write_stage_files=stage_files, publish=publish,
    )
    return periods


def _summary(spark: SparkSession, store: FeedStore, load: FeedLoad, periods: list[int]) -> DataFrame:
    if not periods:
        return spark.createDataFrame([], _SUMMARY)
    source = FeedStore(spark, store.root + "/stage_rows") if load.feed == "injection_url_feed" else store
    hist = source.raw.read().filter(F.col(PERIOD).isin(periods))
    return hist.groupBy(F.col(PERIOD).cast("int").alias(PERIOD)).agg(
        F.count(F.lit(1)).cast("bigint").alias("stage_rows"),
        F.sum(col(load.measure)).cast("bigint").alias("measure"),
    ).select(F.lit(load.feed).alias("feed"), PERIOD, "stage_rows", "measure")


def feed_history_backfill(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load every delivered period of every feed at once; one row per (feed, period) loaded.

    Raw and BI histories are written and the BI tables published, as compressed CSV because they hold
    all months at once (a CSV export that is there already stays plain); the per-period stage hand-off
    files belong to monthly runs and are not written. A feed whose tables fail validation has no row.
    """
    tables = Tables(spark, root)
    base = out or run_dir(spark, "backfill")
    frames = []
    for load in LOADS:
        store = FeedStore(spark, f"{base}/{load.feed}", compressed=True)
        try:
            periods = _load_feed(tables, store, load, None, stage_files=False)
        except SchemaMismatch as err:  # a table that doesn't match stops only its own feed
            log.error("backfill of %s failed: %s", load.feed, err)
            periods = []
        frames.append(_summary(spark, store, load, periods))
    out_df = frames[0]
    for f in frames[1:]:
        out_df = out_df.unionByName(f)
    return out_df


def monthly_run(
    spark: SparkSession, root: str, run_date: dt.date, out: str, export: bool = True, curation: Curation = Curation()
) -> DataFrame:
    """Resolve the period a run date reports and load every feed's drop for it.

    A feed whose tables fail validation, or whose load fails, is reported
    with null ``stage_rows`` and leaves the other feeds' loads intact; each
    feed writes only its own period partitions, so a rerun replaces them.
    ``out`` holds the histories of all months: pass the same folder each month. ``export`` also writes
    each raw history's spreadsheet working copy. Rows of large traffic without a partner are listed
    under ``<feed>/missing_partners`` for the period.
    """
    period = Period.reporting(run_date)
    tables = Tables(spark, root)
    base = out.rstrip("/")
    rows = []
    failures: dict[str, Exception] = {}
    for load in LOADS:
        store = FeedStore(spark, f"{base}/{load.feed}")
        try:
            periods = _load_feed(tables, store, load, [period.folder], export=export, curation=curation)
        except Exception as err:  # one feed's failure must not stop the others
            failures[load.feed] = err
            rows.append((load.feed, period.load_period, None))
            continue
        if not periods:
            rows.append((load.feed, period.load_period, 0))
            continue
        n = _summary(spark, store, load, periods).select("stage_rows").collect()
        rows.append((load.feed, period.load_period, int(n[0][0]) if n else 0))
    schema = T.StructType([
        T.StructField("feed", T.StringType()),
        T.StructField(PERIOD, T.IntegerType()),
        T.StructField("stage_rows", T.LongType()),
    ])
    for name, err in failures.items():
        log.error("monthly load of %s for %s failed: %s", name, period.folder, err)
    return spark.createDataFrame(rows, schema)


def load_deliveries(
    spark: SparkSession, root: str, store: FeedStore, ledger: DeliveryLedger,
    feed_name: str = "commerce_feed", limit: int | None = None,
) -> int:
    """Load a feed's deliveries one at a time in arrival order, each replacing its period.

    A delivery already recorded in the ledger, or older than a recorded
    delivery of the same folder, is skipped, so a restart resumes after the
    last loaded delivery and replays never regress a period. ``limit`` stops
    after that many loads (to resume later). Returns the number loaded.
    """
    tables = Tables(spark, root)
    load = next(x for x in LOADS if x.feed == feed_name)
    _feed_frame(tables, load)
    # One delivery at a time: read the table as scanned, without rebalancing each small slice.
    feed = tables.table(load.feed)
    if load.feed == "injection_url_feed":
        feed = injection.with_table_position(feed)
    pending = (
        feed.groupBy(FOLDER, TIME).agg(F.count(F.lit(1)).alias("rows"))
        .select(FOLDER, F.unix_micros(TIME).alias("us"), "rows")
        .orderBy("us", FOLDER)
        .collect()
    )
    done = ledger.loaded(feed_name)
    todo = []
    for folder, us, rows in pending:
        if done.get(folder, -1) < us and (limit is None or len(todo) < limit):
            todo.append((folder, us, rows))
            done[folder] = us
    if not todo:
        return 0
    # The feed is read once and put down by delivery; each load then reads its own delivery alone. As the
    # rows of a delivery lie together in the feed, few tasks hold them: files for all cores let all of them load it.
    staged = f"{run_dir(spark, 'deliveries')}/{feed_name}"
    share = sum(rows for _, _, rows in todo) // (len(todo) * spark.sparkContext.defaultParallelism) + 1
    keep_files_open(spark)
    _of_deliveries(feed, todo).write.option("maxRecordsPerFile", max(share, DELIVERY_FILE_ROWS)).partitionBy("delivery").parquet(staged)
    for place, (folder, us, _rows) in enumerate(todo):
        period = Period.from_folder(folder).load_period
        one = spark.read.schema(feed.schema).parquet(f"{staged}/delivery={place}").withColumn(PERIOD, F.lit(period))
        if load.feed == "injection_url_feed":
            injection.load_urls(store, load.stage(one, tables), [period], stage_files=False)
        else:
            store.raw.replace_period(load.stage(one, tables), period)
        ledger.record(feed_name, folder, us, period, _rows)
    return len(todo)


def _of_deliveries(feed: DataFrame, todo: list[tuple[str, int, int]]) -> DataFrame:
    """Rows of the listed deliveries, with the delivery's place in the list as ``delivery``."""
    places = feed.sparkSession.createDataFrame([(f, us, i) for i, (f, us, _) in enumerate(todo)], "__folder string, __us bigint, delivery int")
    same = (feed[FOLDER] == places["__folder"]) & (F.unix_micros(feed[TIME]) == places["__us"])
    return feed.join(F.broadcast(places), same).drop("__folder", "__us")


def redelivery_summary(store: FeedStore, ledger: DeliveryLedger, feed_name: str = "commerce_feed") -> DataFrame:
    """Per period of the history: the delivery kept, stage rows, logos served and revenue."""
    kept = ledger.read().filter(F.col("feed") == feed_name).groupBy(PERIOD).agg(
        F.max("drop_time_us").alias("__us")
    )
    hist = store.raw.read().groupBy(F.col(PERIOD).cast("int").alias(PERIOD)).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(col("Logos Served")).alias("logos_served"),
        F.sum(col("Total Revenue")).cast("decimal(18,2)").alias("total_revenue"),
    )
    j = kept.join(hist, PERIOD, "left")
    return j.select(
        F.col(PERIOD).cast("int"),
        F.timestamp_micros("__us").alias("delivered_at"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.col("logos_served").cast("bigint"),
        F.col("total_revenue"),
    )


def commerce_redelivery_replace(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load every commerce delivery in arrival order into a fresh history; summarise the result."""
    base = out or run_dir(spark, "commerce_deliveries")
    store = FeedStore(spark, f"{base}/commerce_feed")
    ledger = DeliveryLedger(spark, f"{base}/_deliveries")
    load_deliveries(spark, root, store, ledger)
    return redelivery_summary(store, ledger)


def export_history(spark: SparkSession, history_path: str, out_path: str) -> None:
    """Export any raw or BI history (a period table) as one UTF-8 CSV with byte-order mark.

    The period comes first. ``files.export_csv`` says how a large one is laid out.
    """
    history = PeriodTable(spark, history_path).read()
    ordered = history.select(col(PERIOD), *[col(c) for c in history.columns if c != PERIOD])
    files.export_csv(ordered, out_path)


def history_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the commerce history, export it as one UTF-8 CSV with byte-order mark, and read it back."""
    base = out or run_dir(spark, "history_export")
    tables = Tables(spark, root)
    load = LOADS[0]
    store = FeedStore(spark, f"{base}/{load.feed}")
    _load_feed(tables, store, load, None, stage_files=False)
    export_history(spark, store.raw.path, store.history_export_path)
    types = {name: typ for name, typ in [(PERIOD, "int"), *commerce.STAGE_LAYOUT]}
    return files.read_export(spark, store.history_export_path, types)


def _bi_history(spark: SparkSession, root: str, feed: str, layout, restate=None, out: str | None = None) -> DataFrame:
    base = out or run_dir(spark, f"bi-{feed}")
    load = next(x for x in LOADS if x.feed == feed)
    store = FeedStore(spark, f"{base}/{feed}")
    _load_feed(Tables(spark, root), store, load, None)
    bi = store.bi.read()
    if restate is not None:
        bi = restate(bi)
    return L.project_layout(bi, [(PERIOD, "int"), *layout])


def commerce_bi_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The commerce dashboard history of every period, as written and published."""
    return _bi_history(spark, root, "commerce_feed", commerce.BI_LAYOUT, out=out)


def campaign_event_bi_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The campaign dashboard history of every period, country aliases restated over all of it."""
    return _bi_history(spark, root, "campaign_event_feed", campaigns.EVENT_BI_LAYOUT, campaigns.restate_history, out)


def asset_event_bi_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The asset dashboard history of every period."""
    return _bi_history(spark, root, "asset_event_feed", campaigns.ASSET_BI_LAYOUT, out=out)
