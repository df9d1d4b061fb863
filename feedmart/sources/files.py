"""Text files: tab-separated extracts and stages, CSV lookups and exports.

Reads take every column as text and cast by name to the declared types, so
ids keep leading zeros and files with reordered headers still bind
correctly. Writes keep values byte for byte: no whitespace trimming,
doubled quotes inside quoted fields, empty text written as nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from feedmart.operators.layout import col
from feedmart.session import keep_files_open

BOM = "\ufeff"
PERIOD = "load_period"
# Tokens the extract tool writes for a missing value. Only these become
# null; any other text, including "NA" (North America), is kept.
DEFAULT_NA_TOKENS = ("",)
# Values may hold line breaks, so one task reads a whole file. Longer texts are written as several files.
FILE_RECORDS = 500_000

_WRITE_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _read_text_table(spark: SparkSession, path: str, sep: str, line_breaks: bool = True) -> DataFrame:
    return (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("escape", '"')
        .option("quote", '"')
        .option("multiLine", str(line_breaks).lower())
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def _cast_by_name(df: DataFrame, schema: Mapping[str, str] | None, na_tokens: Sequence[str]) -> DataFrame:
    out = []
    text_columns = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    for c in df.columns:
        name = c.lstrip(BOM)
        v = col(c)
        if na_tokens and c in text_columns:
            v = F.when(v.isin(list(na_tokens)), F.lit(None)).otherwise(v)
        if schema and name in schema and schema[name] != "string":
            v = v.cast(schema[name])
        out.append(v.alias(name))
    return df.select(*out)


def read_feed(
    spark: SparkSession, path, schema: Mapping[str, str] | None = None, na_tokens: Sequence[str] = DEFAULT_NA_TOKENS,
    *, with_source: bool = False, line_breaks: bool = True,
) -> DataFrame:
    """Read a tab-separated extract with a header, casting declared columns by name.

    ``with_source`` adds ``source_path`` and ``source_time`` (the file's
    modification time) to every row. ``line_breaks=False`` promises that no
    value holds a line break, which lets Spark split large files.
    """
    df = _read_text_table(spark, path, "\t", line_breaks)
    if with_source:
        meta = F.col("_metadata")
        df = df.withColumn("source_path", meta.getField("file_path")).withColumn(
            "source_time", meta.getField("file_modification_time")
        )
    return _cast_by_name(df, schema, na_tokens)


def read_history_csv(
    spark: SparkSession, path: str, schema: Mapping[str, str] | None = None, na_tokens: Sequence[str] = DEFAULT_NA_TOKENS
) -> DataFrame:
    """Read a cumulative CSV history (with or without byte-order mark).

    Many tasks share a large file, unless a value in it may hold a line break.
    """
    return _cast_by_name(_read_text_table(spark, path, ",", _may_break_lines(spark, path)), schema, na_tokens)


def _may_break_lines(spark: SparkSession, path: str) -> bool:
    """Whether lines of CSV files may differ from records.

    A record that goes on in the next line leaves an odd number of quotes behind. A carriage return
    within a line and a line of nothing but white space also count, as they can be values.
    """
    line = F.regexp_replace("value", "\r$", "")
    odd = F.length(F.regexp_replace(line, '[^"]', "")) % 2 == 1
    return not spark.read.text(path, lineSep="\n").filter(odd | line.contains("\r") | line.rlike(r"^[\x00-\x20]+$")).isEmpty()


def read_lookup(
    spark: SparkSession, path: str, schema: Mapping[str, str] | None = None, na_tokens: Sequence[str] = DEFAULT_NA_TOKENS
) -> DataFrame:
    """Read a mapping CSV."""
    return read_history_csv(spark, path, schema, na_tokens)


def _writer(df: DataFrame, sep: str, header: bool):
    w = df.write.mode("overwrite").option("maxRecordsPerFile", FILE_RECORDS).option("header", str(header).lower()).option("sep", sep)
    for k, v in _WRITE_OPTIONS.items():
        w = w.option(k, v)
    return w


def write_stage(df: DataFrame, path: str, partition_by: str | None = None, compressed: bool = False) -> None:
    """Write stage rows as tab-separated text with a header, replacing ``path``.

    With ``partition_by`` each period lands in its own sub-folder, written in
    one job. ``compressed`` files end in ``.gz``; ``read_feed`` reads both.
    """
    w = _writer(df, "\t", True)
    if compressed:
        w = w.option("compression", "gzip")
    if partition_by:
        keep_files_open(df.sparkSession)
        w = w.partitionBy(partition_by)
    w.csv(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a history as one UTF-8 CSV with byte-order mark, in ordered parts.

    The first part holds the mark and the header and no rows, so the parts
    joined in the order of their names are one CSV, however large. They are
    written in parallel; ``read_export`` reads them back.
    """
    _header(df).unionAll(df.select(_record(df.columns))).write.mode("overwrite").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _header(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([(BOM + _csv_line(df.columns),)], "value string").coalesce(1)


def _record(columns: Sequence[str]) -> Column:
    """A row as one line of CSV, in the column ``value``."""
    options = {k: v for k, v in _WRITE_OPTIONS.items() if k != "encoding"}
    return F.to_csv(F.struct(*[col(c).alias(f"c{i}") for i, c in enumerate(columns)]), options).alias("value")


def export_periods(history: DataFrame, path: str, periods: Iterable[int], compressed: bool = False) -> None:
    """Write some periods of ``history`` as parts of one UTF-8 CSV with byte-order mark.

    ``_header`` holds the mark and the header, and each period has a folder of its own, so that
    ``cat _header/part-* load_period=*/part-*`` is one CSV in the order of periods. Only the folders of
    ``periods`` are written, each swapped in when its rows are complete; a failed run leaves the export
    as it was. When the columns have changed, all periods are written anew. ``load_period`` comes first.

    The parts of a ``compressed`` export are gzip files, which joined in the same way are one gzip file
    of that CSV. An export that is there already stays as it is, compressed or not.
    """
    spark, path = history.sparkSession, path.rstrip("/")
    history = history.select(col(PERIOD), *[col(c) for c in history.columns if c != PERIOD])
    columns = _exported_columns(spark, path)
    same = columns == history.columns
    if columns is not None:
        compressed = all(f.endswith(".gz") for f in spark.read.text(f"{path}/_header/part-*").inputFiles())
    options = {"maxRecordsPerFile": FILE_RECORDS, "compression": "gzip" if compressed else "none"}
    rows = history.filter(F.col(PERIOD).isin([int(p) for p in periods])) if same else history
    filled = {r[0] for r in rows.select(PERIOD).distinct().collect()}
    lines = rows.select(_record(history.columns), col(PERIOD))
    keep_files_open(spark)
    lines.write.mode("overwrite").options(partitionOverwriteMode="dynamic", **options).partitionBy(PERIOD).text(path)
    for p in sorted({int(p) for p in periods} - filled):
        lines.select("value").limit(0).write.mode("overwrite").options(**options).text(f"{path}/{PERIOD}={p}")
    if not same:
        _header(history).write.mode("overwrite").options(**options).text(f"{path}/_header")


def _exported_columns(spark: SparkSession, path: str) -> list[str] | None:
    try:
        return [c.lstrip(BOM) for c in _read_text_table(spark, f"{path}/_header/part-*", ",").columns]
    except AnalysisException:
        return None


def read_periods(spark: SparkSession, path: str, schema: Mapping[str, str] | None = None, na_tokens: Sequence[str] = DEFAULT_NA_TOKENS) -> DataFrame:
    """Read what ``export_periods`` wrote, casting declared columns by name."""
    columns = _exported_columns(spark, path.rstrip("/"))
    if columns is None:
        raise FileNotFoundError(f"no export by period: {path}")
    return _cast_by_name(_records(spark, f"{path.rstrip('/')}/{PERIOD}=*", columns), {PERIOD: "int", **(schema or {})}, na_tokens)


def _records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Rows of CSV files without a header."""
    reader = spark.read.schema(", ".join(f"`{c}` string" for c in columns))
    return reader.options(header="false", multiLine="true", quote='"', escape='"', emptyValue="").csv(path)


def _csv_line(values: Sequence[str]) -> str:
    return ",".join('"' + v.replace('"', '""') + '"' if re.search(r'[",\r\n]', v) else v for v in values)


def read_export(
    spark: SparkSession, path: str, schema: Mapping[str, str] | None = None, na_tokens: Sequence[str] = DEFAULT_NA_TOKENS
) -> DataFrame:
    """Read what ``export_csv`` wrote, casting declared columns by name."""
    first = f"{path.rstrip('/')}/part-00000*"
    columns = [c.lstrip(BOM) for c in _read_text_table(spark, first, ",").columns]
    rows = _records(spark, path, columns).where(~F.col("_metadata.file_name").startswith("part-00000"))
    return _cast_by_name(rows, schema, na_tokens)


def publish_bi(df: DataFrame, path: str, periods: Iterable[int], fmt: str = "csv", compressed: bool = False) -> None:
    """Publish a BI table as CSV with byte-order mark (see ``export_periods``), of which only ``periods`` change, or as Parquet."""
    if fmt == "csv":
        export_periods(df, path, periods, compressed)
    elif fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
    else:
        raise ValueError(f"unknown format: {fmt}")
