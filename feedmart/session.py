"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution (coalescing, skew
# splitting, join conversion at run time) and UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "feedmart") -> SparkSession:
    """A local session for development and tests, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When unset, a local session gets a fresh folder of its own; a cluster
    session must name a shared folder, since a machine-local one would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    d = tempfile.mkdtemp(prefix="feedmart-")
    sc.setCheckpointDir(d)
    return d


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run's written tables."""
    return f"{shared_dir(spark)}/feedmart-runs/{name}-{uuid.uuid4().hex[:12]}"


def keep_files_open(spark: SparkSession) -> None:
    """Let a task that writes a folder for each period keep the files of all its periods open.

    By default Spark sorts the rows of such a task, which takes memory or disk for all of them. A
    setting that the session already has stays.
    """
    if spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", "0") == "0":
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "100")


def saved(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table under a run's folder and read it back, which also cuts its lineage."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
