"""Runs over delivery folders of text files, as they come from the people who extract them.

A folder ``<fiscal month>-<fiscal year>`` holds the month's files. The name of a file says which load
it belongs to; several files (``commerce_feed-1.tsv``, ``commerce_feed-2.tsv``, or a folder of parts)
make one delivery. Files that belong to no load are left alone. A run takes any number of folders
and adds them to histories that last from run to run; running a folder again replaces its month.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.fiscal import Period
from feedmart.jobs import feeds
from feedmart.jobs.runs import LOADS, Curation, load_feed
from feedmart.operators.deliveries import delivered_periods
from feedmart.plans import campaigns, inline
from feedmart.plans.runner import FeedStore
from feedmart.session import run_dir, saved
from feedmart.sources.drops import list_drops, read_drops
from feedmart.sources.tables import FEEDS, Tables

PERIOD = "load_period"
log = logging.getLogger(__name__)

Write = Callable[[DataFrame, Tables, FeedStore, Curation], object]


@dataclass(frozen=True)
class FolderLoad:
    """One load: the file that feeds it, the types of its columns other than text, and what it writes."""

    name: str
    file: str
    types: Mapping[str, str]
    write: Write
    positions: bool = False


def _of_feed(name: str, file: str) -> FolderLoad:
    load = next(x for x in LOADS if x.feed == file)
    urls = file == "injection_url_feed"

    def write(feed: DataFrame, tables: Tables, store: FeedStore, curation: Curation) -> None:
        load_feed(tables, store, load, feed, export=urls, curation=curation)

    return FolderLoad(name, file, FEEDS[file], write, positions=urls)


# The loads and their files. Where a feed has its own declared columns, they give the types;
# the others are typed as in the report they end in.
FOLDER_LOADS: tuple[FolderLoad, ...] = (
    _of_feed("commerce_monthly_load", "commerce_feed"),
    _of_feed("campaign_event_monthly_load", "campaign_event_feed"),
    _of_feed("asset_event_monthly_load", "asset_event_feed"),
    _of_feed("inline_content_monthly_load", "inline_extract"),
    _of_feed("injection_url_history", "injection_url_feed"),
    FolderLoad("gated_download_load", "gated_download_feed", dict(campaigns.GATED_LAYOUT), lambda f, t, s, _: feeds.gated_download_load(f, t.spark, s)),
    FolderLoad("device_recommendation_load", "device_recommendations", dict(inline.DEVICE_LAYOUT), lambda f, t, s, _: feeds.device_recommendation_load(f, t, s)),
    FolderLoad("console_logo_load", "console_logos", dict(inline.CONSOLE_LAYOUT), lambda f, t, s, _: feeds.console_logo_load(f, t, s)),
    FolderLoad("ar_interaction_load", "ar_interactions", dict(inline.AR_STAGE_LAYOUT), lambda f, t, s, _: feeds.ar_interaction_load(f, t, s)),
    FolderLoad("ar_url_load", "ar_urls", {}, lambda f, t, s, _: feeds.ar_url_load(f, t.spark, s)),
    FolderLoad("os_campaign_load", "os_campaign", {"month": "int", **dict(inline.OS_STAGE_LAYOUT)}, lambda f, t, s, _: feeds.os_campaign_load(f, t, s)),
    FolderLoad("publisher_feed_load", "publisher_feed", FEEDS["inline_extract"], lambda f, t, s, _: feeds.publisher_feed_load(f, t.spark, s)),
    FolderLoad("store_review_load", "store_reviews", FEEDS["inline_extract"], lambda f, t, s, _: feeds.store_review_load(f, t.spark, s)),
    FolderLoad("sis_feed_load", "sis_feed", FEEDS["inline_extract"], lambda f, t, s, _: feeds.sis_feed_load(f, t.spark, s)),
    FolderLoad("banner_injection_load", "banner_injection", {"Month": "int", **FEEDS["injection_url_feed"]}, lambda f, t, s, _: feeds.banner_injection_load(f, t.spark, s)),
    FolderLoad("xis_injection_monthly_load", "xis_injection", FEEDS["inline_extract"], lambda f, t, s, _: feeds.xis_injection_load(f, t, s)),
)


def run_folders(
    spark: SparkSession, drops: str, tables_root: str, out: str, periods: Iterable[Period] | None = None,
    curation: Curation = Curation(), loads: Sequence[FolderLoad] = FOLDER_LOADS, at_once: int = 4,
) -> DataFrame:
    """Load the folders of ``periods`` (all when ``None``) under ``drops`` into the histories under ``out``.

    ``tables_root`` holds the lookup tables. Each load keeps its outputs under ``<out>/<load>``: raw
    history (``raw``, a folder for each month), stage files, dashboard tables and, where the load has
    an audit, ``missing_partners``. ``at_once`` loads run side by side. A load that fails is logged and
    has null counts in its months; the others go on.

    Returns one row for each load and month delivered to it: ``stage_rows`` of that month and
    ``history_rows``, the rows of the history up to and with it.
    """
    wanted = None if periods is None else {p.folder for p in periods}
    found = [d for d in list_drops(spark, drops) if wanted is None or d.folder in wanted]
    tables, staged = Tables(spark, tables_root), run_dir(spark, "folders")

    def run(load: FolderLoad) -> list[tuple]:
        own = [d for d in found if d.belongs_to(load.file)]
        if not own:
            return []
        months = sorted({Period.from_folder(d.folder).load_period for d in own})
        store = FeedStore(spark, f"{out.rstrip('/')}/{load.name}")
        try:
            load.write(saved(read_drops(spark, own, load.types, load.positions), staged, load.name), tables, store, curation)
            return _counts(load, store, months)
        except Exception as err:  # one load's failure must not stop the others
            log.error("%s failed: %s", load.name, err)
            return [(load.name, m, None, None) for m in months]

    with ThreadPool(at_once) as pool:
        rows = [row for counted in pool.map(run, loads, chunksize=1) for row in counted]
    return spark.createDataFrame(rows, f"load string, {PERIOD} int, stage_rows bigint, history_rows bigint")


def _counts(load: FolderLoad, store: FeedStore, months: list[int]) -> list[tuple]:
    def by_month(store: FeedStore) -> dict[int, int]:
        return dict(store.raw.read().groupBy(PERIOD).count().collect())

    history = by_month(store)
    stage = by_month(FeedStore(store.spark, f"{store.root}/stage_rows")) if load.positions else history
    return [(load.name, m, stage.get(m, 0), sum(n for p, n in history.items() if p <= m)) for m in months]
