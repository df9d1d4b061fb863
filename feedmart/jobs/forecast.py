"""Traffic forecasts: each partner's logos served in the coming months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions import fiscal
from feedmart.jobs import commerce
from feedmart.operators.deliveries import PERIOD
from feedmart.operators.layout import col
from feedmart.session import run_dir, saved
from feedmart.sources.tables import Tables

AHEAD = 3
WINDOWS = (6, 12, 3, 1)
"""How many recent months a forecast may look at, the preferred number first."""
TRIALS = 4


def partner_series(months: DataFrame) -> DataFrame:
    """One row per partner: its first month and its traffic by month, both by month number."""
    entry = F.struct(fiscal.month_index(PERIOD).alias("month"), F.greatest(F.coalesce("traffic", F.lit(0)), F.lit(0)).cast("double").alias("traffic"))
    series = months.groupBy("partner").agg(F.collect_list(entry).alias("entries"))
    return series.select("partner", F.array_min("entries")["month"].alias("first"), F.map_from_entries("entries").alias("series"))


def _traffic(month: Column) -> Column:
    return F.coalesce(F.try_element_at("series", month), F.lit(0.0))


def _typical(last: int, window: int) -> Column:
    """Median traffic of up to ``window`` months ending with ``last``; null for partners that start later."""
    start = F.greatest("first", F.lit(last - window + 1))
    seen = F.array_sort(F.transform(F.sequence(start, F.greatest(start, F.lit(last))), _traffic))
    n = F.size(seen)
    middle = (F.get(seen, F.floor((n - 1) / 2).cast("int")) + F.get(seen, F.floor(n / 2).cast("int"))) / 2
    return F.when(F.col("first") <= last, middle)


def best_window(series: DataFrame, latest: int) -> int:
    """The window that would have forecast the last known months best.

    Each trial hides the newest months, forecasts the next ``AHEAD`` from those before, and adds up the
    absolute errors of all partners. Partners are compared where they are; one row of sums comes back.
    """
    ends = [latest - AHEAD - i * 2 for i in range(TRIALS)]
    errors = [
        F.sum(sum((F.coalesce(F.abs(_typical(end, w) - _traffic(F.lit(end + h))), F.lit(0.0)) for end in ends for h in range(1, AHEAD + 1)), F.lit(0.0)))
        for w in WINDOWS
    ]
    sums = series.agg(*[e.alias(f"w{w}") for e, w in zip(errors, WINDOWS)]).first()
    return min(WINDOWS, key=lambda w: sums[f"w{w}"] or 0.0)


def forecast_traffic(months: DataFrame) -> DataFrame:
    """Expected traffic of each partner in the three fiscal months after the newest one in ``months``.

    ``months`` has one row per partner and ``load_period`` with its ``traffic``; months without a row
    count as 0 from the partner's first month on. The forecast is the median of the partner's recent
    months, which single peaks don't move. An empty table gives no rows.
    """
    latest = months.agg(F.max(fiscal.month_index(PERIOD))).first()[0]
    series = partner_series(months)
    if latest is None:
        return series.select("partner", F.lit(0).alias(PERIOD), F.lit(0.0).alias("forecast"))
    expected = series.select("partner", _typical(latest, best_window(series, latest)).alias("forecast"))
    coming = F.explode(F.array(*[F.lit(latest + h) for h in range(1, AHEAD + 1)]))
    return expected.select("partner", coming.alias("month"), "forecast").select("partner", fiscal.index_period("month").alias(PERIOD), "forecast")


def partner_months(spark: SparkSession, root: str) -> DataFrame:
    """Each partner's logos served by month, over the commerce rows of every period."""
    rows = commerce.commerce_stage_rows(Tables(spark, root))
    return rows.groupBy(col(commerce.PARTNER).alias("partner"), F.col(PERIOD).cast("int").alias(PERIOD)).agg(
        F.coalesce(F.sum(col(commerce.LOGOS)), F.lit(0)).alias("traffic")
    )


def partner_traffic_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every partner's expected logos served for the coming three months (see :func:`forecast_traffic`)."""
    return forecast_traffic(saved(partner_months(spark, root), run_dir(spark, "forecast"), "months"))
