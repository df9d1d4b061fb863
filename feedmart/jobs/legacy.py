"""Taking over histories that were kept as CSV files and edited in spreadsheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions import fiscal, text
from feedmart.operators import layout as L
from feedmart.operators.layout import col
from feedmart.session import run_dir, saved
from feedmart.sources.files import read_history_csv
from feedmart.sources.history import PeriodTable

PERIOD = "load_period"
SOURCE = "history_source"
LEGACY = "legacy"


def repaired_label(label: Column) -> Column:
    """A month label as it was before spreadsheets: ``01-Jul``, from ``1-Jul`` or any nesting of guards."""
    return text.pad_label(F.trim(text.unguard_text(F.ltrim(label, F.lit("'")))))


def period_of(label: Column, year: Column) -> Column:
    """The period of a repaired label in a fiscal year. A label that names no month stops the import."""
    month = F.split_part(label, F.lit("-"), F.lit(1)).try_cast("int")
    period = F.when(month.between(1, 12), year * 100 + month)
    wrong = F.concat(F.lit("no period for month "), F.coalesce(label, F.lit("null")), F.lit(" of "), F.coalesce(year.cast("string"), F.lit("null")))
    return F.when(fiscal.fiscal_label(period) == label, period).otherwise(F.raise_error(wrong).cast("int"))


def import_history(spark: SparkSession, path: str, history: PeriodTable, layout: L.Layout, label: str = "Month", year: str = "Fiscal Year") -> list[int]:
    """Write the rows of a legacy CSV file into a raw history; return the periods written.

    Columns are matched by name and typed as in ``layout``. The rows are marked ``legacy`` in
    ``history_source``; rows that loads write have none there. A period that a load has written since
    is left alone, so the file can be imported again at any time.
    """
    rows = read_history_csv(spark, path, dict(layout))
    rows = L.with_exact(rows, {label: repaired_label(col(label))})
    rows = L.with_exact(rows, {PERIOD: period_of(col(label), col(year))})
    rows = L.project_layout(rows, [(PERIOD, "int"), *layout]).withColumn(SOURCE, F.lit(LEGACY))
    rows = saved(rows, run_dir(spark, "legacy-import"), "rows")
    loaded = set()
    if history.exists():
        own = with_source(history.read()).where(F.col(SOURCE) != LEGACY)
        loaded = {r[0] for r in own.select(PERIOD).distinct().collect()}
    periods = sorted({r[0] for r in rows.select(PERIOD).distinct().collect()} - loaded)
    if periods:
        history.replace_periods(rows.where(F.col(PERIOD).isin(periods)), periods)
    return periods


def with_source(history: DataFrame) -> DataFrame:
    """A raw history with ``history_source`` filled: ``legacy``, or ``feed`` for rows that loads wrote."""
    known = F.col(SOURCE) if SOURCE in history.columns else F.lit(None)
    return history.withColumn(SOURCE, F.coalesce(known, F.lit("feed")))
