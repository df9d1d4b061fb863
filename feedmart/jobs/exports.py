"""Keeping the dashboards' exports up to date with what has been delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.fiscal import Period
from feedmart.jobs.runs import LOADS, load_feed
from feedmart.operators.deliveries import FOLDER, TIME
from feedmart.plans.runner import FeedStore
from feedmart.sources.history import DeliveryLedger
from feedmart.sources.tables import Tables


def refresh_exports(tables: Tables, feeds: dict[str, DataFrame], out: str) -> dict[str, list[int]]:
    """Take new deliveries of ``feeds`` into the histories under ``out`` and rewrite their months' exports.

    A ledger tells which delivery of each folder is already in, so months without a newer one are
    neither loaded nor written. It is brought up to date last: a run that fails leaves the exports as
    they were and starts again. Returns the periods written for each feed.
    """
    spark, written = tables.spark, {}
    ledger = DeliveryLedger(spark, f"{out}/_deliveries")
    for name, feed in feeds.items():
        load, done = next(x for x in LOADS if x.feed == name), ledger.loaded(name)
        latest = feed.groupBy(FOLDER).agg(F.unix_micros(F.max(TIME)).alias("us")).collect()
        new = {folder: us for folder, us in latest if done.get(folder, -1) < us}
        written[name] = sorted(Period.from_folder(f).load_period for f in new)
        if new:
            load_feed(tables, FeedStore(spark, f"{out}/{name}"), load, feed.filter(F.col(FOLDER).isin(list(new))), stage_files=False)
            ledger.record_all(name, new)
    return written
