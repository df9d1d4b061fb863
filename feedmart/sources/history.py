"""Period-partitioned history tables.

A history is a Parquet table partitioned by ``load_period``. Loading a
period replaces exactly that period's partition, so reruns, redeliveries
and restarts leave one copy of each period and never touch other periods.
Reading "as of" a period is a partition-pruned filter.

Many periods are replaced in one job with dynamic partition overwrite: the
new files are staged and each touched partition is swapped at job commit,
so a failed job leaves the old partitions in place. A period that must
become empty is written as an empty partition, since dynamic overwrite
cannot express "no rows".

Columns are matched by name: a month that gains a column is written with
it, and old partitions read it as null through schema merging. Old
partitions are rewritten only by an explicit purge, and then only those
that hold rows to remove.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from feedmart.session import keep_files_open

PERIOD = "load_period"


class PeriodTable:
    """A history table at ``path`` partitioned by ``load_period``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def partition_path(self, period: int) -> str:
        return f"{self.path}/{PERIOD}={int(period)}"

    def replace_period(self, rows: DataFrame, period: int) -> None:
        """Replace one period with ``rows`` (which may be empty)."""
        own = F.lit(int(period))
        body = rows.filter(F.col(PERIOD) == own) if PERIOD in rows.columns else rows.withColumn(PERIOD, own)
        self.replace_periods(body, [period])

    def replace_periods(self, rows: DataFrame, periods: Iterable[int] | None = None) -> None:
        """Replace every period present in ``rows`` in one job.

        ``periods`` lists the periods that the load covers; those without rows
        become empty, whatever they held before. Rows are counted per listed
        period while they are written. Rows are written by the tasks that
        hold them: moving them first would cost many times the size of the
        history.
        """
        wanted = sorted({int(p) for p in periods or ()})
        counts = Observation()
        if wanted:
            rows_of = (F.count_if(F.col(PERIOD) == p).alias(f"p{p}") for p in wanted)
            body = rows.observe(counts, *rows_of)
        else:
            body = rows
        keep_files_open(self.spark)
        body.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PERIOD).parquet(self.path)
        found = _observed(counts, rows) if wanted else {}
        for p in wanted:
            if not found.get(f"p{p}"):
                rows.drop(PERIOD).limit(0).write.mode("overwrite").parquet(self.partition_path(p))

    def periods(self) -> list[int]:
        """Periods that hold rows."""
        if not self.exists():
            return []
        return sorted(r[0] for r in self.read().select(PERIOD).distinct().collect())

    def purge(self, keep: Column, staging: str) -> list[int]:
        """Remove rows failing ``keep`` from every period, old ones included; return the periods rewritten.

        Only periods that hold such rows are touched. Their kept rows are
        first written to ``staging`` (a folder of this run), then swapped in,
        so the history is never read and overwritten by the same job.
        """
        if not self.exists():
            return []
        history = self.read()
        bad = sorted(r[0] for r in history.filter(~keep | keep.isNull()).select(PERIOD).distinct().collect())
        if not bad:
            return []
        staged = PeriodTable(self.spark, staging)
        staged.replace_periods(history.filter(F.col(PERIOD).isin(bad) & keep), bad)
        self.replace_periods(staged.read().filter(F.col(PERIOD).isin(bad)), bad)
        return bad

    def exists(self) -> bool:
        try:
            self.spark.read.parquet(self.path).schema
            return True
        except AnalysisException:
            return False

    def read(self) -> DataFrame:
        """The whole history, columns merged by name across periods."""
        df = self.spark.read.option("mergeSchema", "true").parquet(self.path)
        return df.withColumn(PERIOD, F.col(PERIOD).cast("int"))

    def as_of(self, period: int) -> DataFrame:
        """The history as it stood after ``period`` was loaded."""
        return self.read().filter(F.col(PERIOD) <= F.lit(int(period)))


def _observed(counts: Observation, rows: DataFrame) -> dict[str, int]:
    """The counts of a write; Spark has none for rows that it knows to be none before it runs."""
    try:
        return counts.get
    except Py4JJavaError:
        if not rows.isEmpty():
            raise
        return {}


class DeliveryLedger:
    """Record of loaded deliveries, so a restart resumes after the last one.

    One small Parquet row per loaded delivery, appended after its period is
    written. A delivery is skipped when it, or a later delivery of the same
    folder, is already recorded, so replaying old deliveries never regresses
    a period.
    """

    SCHEMA = T.StructType([
        T.StructField("feed", T.StringType()),
        T.StructField("drop_folder", T.StringType()),
        T.StructField("drop_time_us", T.LongType()),
        T.StructField(PERIOD, T.IntegerType()),
        T.StructField("rows", T.LongType()),
    ])

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.SCHEMA).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], self.SCHEMA)

    def loaded(self, feed: str) -> dict[str, int]:
        """Latest loaded delivery time (epoch microseconds) per folder."""
        rows = self.read().filter(F.col("feed") == feed).groupBy("drop_folder").agg(F.max("drop_time_us")).collect()
        return {r[0]: r[1] for r in rows}

    def record(self, feed: str, folder: str, time_us: int, period: int, rows: int) -> None:
        self.spark.createDataFrame([(feed, folder, int(time_us), int(period), int(rows))], self.SCHEMA) \
            .coalesce(1).write.mode("append").parquet(self.path)

    def record_all(self, feed: str, deliveries: Mapping[str, int]) -> None:
        """Record the delivery times of many folders at once, without their row counts."""
        rows = [(feed, folder, int(us), int(folder.split("-")[1]) * 100 + int(folder.split("-")[0]), None) for folder, us in deliveries.items()]
        self.spark.createDataFrame(rows, self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
