"""Load deliveries as they land, with Structured Streaming.

A drop folder receives each delivery of a feed as one or more files. The
stream watches the folder; every micro-batch finds the deliveries it saw,
re-reads each of them whole (so a delivery split across batches is still
loaded complete) from the files that held its rows, which are listed beside
the checkpoint. The cost of a batch thus doesn't grow with the folder. It runs the feed's stage plan, replaces the
delivered periods in the history, and records the deliveries in the
ledger. The stream's checkpoint remembers which files were processed, the
ledger which deliveries were loaded, so a restart after a lost driver or
executor resumes where it stopped, and an older delivery arriving after a
newer one of the same folder is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.fiscal import Period
from feedmart.operators.deliveries import FOLDER, PERIOD, TIME
from feedmart.plans import injection
from feedmart.plans.runner import FeedStore
from feedmart.sources.history import DeliveryLedger
from feedmart.sources.tables import FEEDS, Tables

FILE = "delivery_file"
HELD = f"{FOLDER} string, us bigint, {FILE} string"


def declared_schema(feed: str) -> str:
    """The declared columns of a feed as a DDL schema string."""
    return ", ".join(f"`{name}` {typ}" for name, typ in FEEDS[feed].items())


def _load_batch(
    batch: DataFrame, spark: SparkSession, feed: str, source: str, fmt: str,
    tables: Tables, store: FeedStore, ledger: DeliveryLedger, listing: str,
) -> None:
    from feedmart.jobs.runs import LOADS

    load = next(x for x in LOADS if x.feed == feed)
    held = spark.createDataFrame(batch.select(FOLDER, F.unix_micros(TIME), FILE).distinct().collect(), HELD)
    held.coalesce(1).write.mode("append").parquet(listing)
    seen = held.groupBy(FOLDER).agg(F.max("us")).collect()
    done = ledger.loaded(feed)
    todo = {folder: us for folder, us in seen if done.get(folder, -1) <= us}
    if not todo:
        return
    wanted = spark.createDataFrame(list(todo.items()), f"{FOLDER} string, us bigint")
    paths = spark.read.schema(HELD).parquet(listing).join(F.broadcast(wanted), [FOLDER, "us"], "left_semi").select(FILE).distinct()
    whole = spark.read.schema(declared_schema(feed)).option("basePath", source).format(fmt).load([r[0] for r in paths.collect()])
    if feed == "injection_url_feed":
        whole = injection.with_table_position(whole)
    picked = None
    for folder, us in todo.items():
        term = (F.col(FOLDER) == folder) & (F.unix_micros(F.col(TIME)) == us)
        picked = term if picked is None else picked | term
    rows = whole.filter(picked).withColumn(PERIOD, F.split_part(F.col(FOLDER), F.lit("-"), F.lit(2)).cast("int") * 100
                                           + F.split_part(F.col(FOLDER), F.lit("-"), F.lit(1)).cast("int"))
    periods = sorted(Period.from_folder(f).load_period for f in todo)
    stage_rows = load.stage(rows, tables)
    if feed == "injection_url_feed":
        injection.load_urls(store, stage_rows, periods, stage_files=False)
    else:
        store.raw.replace_periods(stage_rows, periods)
        if load.bi is not None:
            store.bi.replace_periods(load.bi(store.raw.read().filter(F.col(PERIOD).isin(periods))), periods)
    counts = {r[0]: r[1] for r in rows.groupBy(FOLDER).count().collect()}
    for folder, us in todo.items():
        ledger.record(feed, folder, us, Period.from_folder(folder).load_period, counts.get(folder, 0))


def watch_drops(
    spark: SparkSession,
    feed: str,
    source: str,
    tables_root: str,
    store: FeedStore,
    ledger: DeliveryLedger,
    checkpoint: str,
    fmt: str = "parquet",
    once: bool = True,
):
    """Start loading a drop folder of ``feed`` deliveries into ``store``.

    ``once`` processes everything already in the folder and stops (an
    available-now trigger, for scheduled runs); otherwise the stream keeps
    watching. Returns the streaming query.
    """
    tables = Tables(spark, tables_root)
    stream = spark.readStream.schema(declared_schema(feed)).format(fmt).load(source).withColumn(FILE, F.col("_metadata.file_path"))
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, _epoch: _load_batch(df, spark, feed, source, fmt, tables, store, ledger, f"{checkpoint}/files"))
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()
