"""Deliveries: which rows of a feed table count.

A feed table holds every delivery as it landed. A delivery is one
``(drop_folder, drop_time)``; a folder delivered twice is fully restated by
its later delivery, so only the rows of the latest delivery per folder count.

The latest-delivery choice is a tiny aggregate (one row per delivery) that is
collected, size-checked and broadcast into a semi-join, so the feed itself is
never shuffled to pick its current rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.functions import fiscal
from feedmart.operators.lookups import broadcast_limit

FOLDER = "drop_folder"
TIME = "drop_time"
PERIOD = "load_period"


def deliveries(feed: DataFrame) -> DataFrame:
    """One row per delivery: folder, time, period and row count (repeats included)."""
    return (
        feed.groupBy(FOLDER, TIME)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn(PERIOD, fiscal.load_period(F.col(FOLDER)))
    )


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """The latest delivery of each folder: ``drop_folder, drop_time``."""
    return feed.groupBy(FOLDER).agg(F.max(TIME).alias(TIME))


def current_rows(feed: DataFrame, folders: Iterable[str] | None = None) -> DataFrame:
    """Rows of the latest delivery of each folder, with ``load_period`` added.

    ``folders`` restricts the result to some folders (one month's run);
    the restriction is a literal predicate, so a feed stored partitioned by
    folder is pruned at the scan. Repeated rows inside a delivery stay.
    """
    return current_rows_and_periods(feed, folders)[0]


def current_rows_and_periods(feed: DataFrame, folders: Iterable[str] | None = None) -> tuple[DataFrame, list[int]]:
    """:func:`current_rows` and the periods delivered, from one metadata pass."""
    if folders is not None:
        folders = list(folders)
        feed = feed.filter(F.col(FOLDER).isin(folders))
    latest = latest_deliveries(feed).select(
        F.col(FOLDER).alias("__folder"), F.unix_micros(F.col(TIME)).alias("__micros")
    )
    limit = broadcast_limit(feed)
    picked = latest.limit(limit + 1).collect()
    if len(picked) <= limit:
        schema = T.StructType([
            T.StructField("__folder", T.StringType()),
            T.StructField("__micros", T.LongType()),
        ])
        keys = F.broadcast(feed.sparkSession.createDataFrame([tuple(r) for r in picked], schema))
    else:
        keys = latest
    cond = (feed[FOLDER] == keys["__folder"]) & (F.unix_micros(feed[TIME]) == keys["__micros"])
    kept = feed.join(keys, cond, "left_semi")
    periods = sorted({_period_of(r[0]) for r in picked}) if len(picked) <= limit else delivered_periods(feed)
    return kept.withColumn(PERIOD, fiscal.load_period(F.col(FOLDER))), periods


def _period_of(folder: str) -> int:
    month, year = folder.split("-")
    return int(year) * 100 + int(month)


def delivered_periods(feed: DataFrame) -> list[int]:
    """Periods with at least one delivery (a small metadata collect)."""
    rows = feed.select(FOLDER).distinct().collect()
    return sorted({_period_of(f) for (f,) in rows})


def with_period(feed: DataFrame) -> DataFrame:
    """All rows of a feed with ``load_period`` added (no delivery choice)."""
    return feed.withColumn(PERIOD, fiscal.load_period(F.col(FOLDER)))


def feed_columns(feed: DataFrame) -> list[str]:
    """The extract's own columns: everything but the delivery bookkeeping."""
    return [c for c in feed.columns if c not in (FOLDER, TIME, PERIOD)]
