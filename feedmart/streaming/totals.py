"""Campaign totals that stay current while deliveries stream in.

The stream keeps a running sum for each delivery and campaign in its state, so rows may arrive in any
order and in any batches. Every micro-batch puts down the sums that it changed under its own number;
a batch that runs again after a stop replaces what it had put down. A reader takes the last sums of
each key and, for every folder, those of its latest delivery alone: as soon as one row of a newer
delivery is in, the figures of the older one are withdrawn, however many of its rows still come.

State and table hold a row for each campaign of each delivery, not the feed's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmart.functions import fiscal
from feedmart.operators.deliveries import FOLDER, PERIOD, TIME
from feedmart.operators.lookups import bounded_broadcast
from feedmart.session import run_dir
from feedmart.streaming.drops import declared_schema

MEASURES = {"impressions": "campaign_impressions", "click_throughs": "click_through"}
KEYS = (FOLDER, TIME, "campaignname")


def feed_stream(spark: SparkSession, path: str, feed: str = "campaign_event_feed", files_per_batch: int | None = None) -> DataFrame:
    """The feed's Parquet files as a stream, new ones included as they land; ``path`` may be a pattern."""
    reader = spark.readStream.schema(declared_schema(feed))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def keep_totals(rows: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the totals of the stream ``rows`` in ``table``; start again with the same ``checkpoint`` to resume.

    ``once`` takes in what is there and stops; otherwise the stream goes on.
    """
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in MEASURES.items()]
    totals = rows.groupBy(*KEYS).agg(F.count("*").alias("row_count"), *sums)

    def put_down(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{table}/batch={batch}")

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(put_down)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()


def campaign_totals(spark: SparkSession, table: str) -> DataFrame:
    """The current totals: one row for each period and campaign of the latest deliveries."""
    parts = spark.read.parquet(table)
    names = ["row_count", *MEASURES]
    last = parts.groupBy(*KEYS).agg(F.max(F.struct("batch", *names)).alias("last")).select(*KEYS, *[f"last.{n}" for n in names])
    latest = bounded_broadcast(last.groupBy(FOLDER).agg(F.max(TIME).alias(TIME)))
    current = last.join(latest, [FOLDER, TIME], "left_semi")
    return current.select(fiscal.load_period(F.col(FOLDER)).cast("int").alias(PERIOD), "campaignname", F.col(TIME).alias("delivered_at"), *names)


def live_campaign_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals after the whole campaign feed has streamed in."""
    folder = run_dir(spark, "campaign-totals")
    keep_totals(feed_stream(spark, f"{root}/campaign_event_feed.parquet*"), f"{folder}/totals", f"{folder}/checkpoint").awaitTermination()
    return campaign_totals(spark, f"{folder}/totals")
