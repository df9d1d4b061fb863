"""Text files: byte-order mark, quoting, headers, declared types on read."""

from __future__ import annotations

import csv
import gzip
import io
from pathlib import Path

from pyspark.sql import functions as F

from feedmart.sources import files


def _joined(folder: str) -> bytes:
    return b"".join(p.read_bytes() for p in sorted(Path(folder).glob("part-*")))


def _part(folder: str) -> bytes:
    parts = sorted(Path(folder).glob("part-*"))
    assert len(parts) == 1
    return parts[0].read_bytes()


def test_export_has_bom_header_and_doubled_quotes(spark, scratch):
    # Made-up rows with a guarded label, an embedded comma, trailing spaces and a null.
    df = spark.createDataFrame(
        [('="01-Jul"', "Acme, Inc.", "Kelova Systems ", None, "")],
        "`Month` string, `Partner Name` string, `Calander Year` string, `Delete?` string, e string",
    )
    out = f"{scratch}/export"
    files.export_csv(df, out)
    raw = _joined(out)
    assert raw.startswith("\ufeff".encode("utf-8") + b"Month,Partner Name,Calander Year,Delete?,e\n")
    assert b'"=""01-Jul""","Acme, Inc.",Kelova Systems ,,' in raw
    back = files.read_export(spark, out).first()
    assert back["Month"] == '="01-Jul"' and back["Calander Year"] == "Kelova Systems "


def test_stage_is_tab_separated(spark, scratch):
    df = spark.createDataFrame([("a\tb", 1)], "x string, n bigint").coalesce(1)
    out = f"{scratch}/stage"
    files.write_stage(df, out)
    assert _part(out) == b'x\tn\n"a\tb"\t1\n'


def test_read_feed_keeps_ids_and_na_text(spark, scratch):
    # Made-up extract with a leading-zero id, the text NA and an empty field.
    p = Path(scratch) / "feed.tsv"
    p.write_bytes("\ufeffid\tregion\tn\n007\tNA\t\n".encode("utf-8"))
    df = files.read_feed(spark, str(p), {"id": "string", "region": "string", "n": "bigint"})
    row = df.first()
    assert df.columns == ["id", "region", "n"]
    assert row["id"] == "007" and row["region"] == "NA" and row["n"] is None


def test_parts_of_an_export_are_one_csv(spark, scratch):
    import csv
    import io

    # Made-up values with line breaks, quotes and separators.
    rows = [(i, f'line {i}\nnext, "quoted"') for i in range(40)]
    files.export_csv(spark.createDataFrame(rows, "n int, `a,b` string").repartition(4), f"{scratch}/big")
    assert len(list(Path(f"{scratch}/big").glob("part-*"))) > 2
    text = _joined(f"{scratch}/big").decode("utf-8-sig")
    found = list(csv.reader(io.StringIO(text, newline="")))
    assert found[0] == ["n", "a,b"] and sorted((int(n), t) for n, t in found[1:]) == rows
    back = files.read_export(spark, f"{scratch}/big", {"n": "int"}).collect()
    assert sorted(map(tuple, back)) == rows


def test_history_export_round_trips(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from feedmart.jobs import commerce, runs

    back = runs.history_csv_export(spark, sf001, out=scratch)
    assert _joined(f"{scratch}/commerce_feed/history_export").startswith("\ufeffload_period,".encode("utf-8"))
    orig = commerce.commerce_monthly_load(spark, sf001)

    def blank_as_null(df):
        # CSV writes empty text and null alike, so they are compared alike.
        return df.select(*[
            F.when(F.col(f"`{f.name}`") == "", None).otherwise(F.col(f"`{f.name}`")).alias(f.name)
            if f.dataType.simpleString() == "string" else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ])

    a, b = blank_as_null(orig), blank_as_null(back).select(*orig.columns)
    assert [f.dataType for f in a.schema.fields] == [f.dataType for f in b.schema.fields]
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_export_by_period_rewrites_only_its_months(spark, scratch):
    # Made-up rows with commas, quotes, line breaks, blanks and nothing.
    odd = ['a, "b"\nc', " x ", None, ""]
    rows = [(m, n, t) for m in (202401, 202402, 202403) for n, t in enumerate(odd)]
    history = spark.createDataFrame(rows, "load_period int, n bigint, `a,b` string").select("n", "`a,b`", "load_period")
    out = Path(scratch) / "export"
    files.export_periods(history, str(out), [202401, 202402, 202403])
    before = {p: p.stat().st_mtime_ns for p in out.rglob("part-*")}
    changed = history.where("load_period <> 202402 or n = 0").where("load_period <> 202403")
    files.export_periods(changed, str(out), [202402, 202403])
    for p in before:
        assert p.exists() == ("202401" in str(p) or "_header" in str(p))
    assert all(p.stat().st_mtime_ns == before[p] for p in out.rglob("part-*") if p in before)

    back = files.read_periods(spark, str(out), {"n": "bigint"})
    want = [(m, n, t or None) for m, n, t in rows if m == 202401 or (m, n) == (202402, 0)]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(want, key=str)
    joined = b"".join(p.read_bytes() for d in sorted(out.iterdir()) if d.is_dir() for p in sorted(d.glob("part-*")))
    text = joined.decode("utf-8-sig")
    assert text.count(files.BOM) == 0 and text.count("load_period") == 1
    assert len(list(csv.reader(io.StringIO(text)))) == 1 + len(want)

    files.export_periods(changed.withColumn("more", F.lit(1)), str(out), [202402])
    wider = files.read_periods(spark, str(out))
    assert wider.columns == ["load_period", "n", "a,b", "more"] and wider.where("more = 1").count() == len(want)


def test_a_compressed_export_stays_one_csv_when_months_are_added(spark, scratch):
    # Made-up rows; the second load doesn't ask for compression.
    rows, out = [(202401, 'a, "b"\nc'), (202402, " x ")], Path(scratch) / "export"
    history = spark.createDataFrame(rows, "load_period int, t string")
    files.export_periods(history.where("load_period = 202401"), str(out), [202401, 202403], compressed=True)
    files.export_periods(history, str(out), [202402])
    parts = [p for d in sorted(out.iterdir()) if d.is_dir() for p in sorted(d.glob("part-*"))]
    assert {p.suffix for p in parts} == {".gz"}
    text = gzip.decompress(b"".join(p.read_bytes() for p in parts)).decode("utf-8-sig")
    assert list(csv.reader(io.StringIO(text)))[1:] == [[str(p), t] for p, t in rows]
    assert sorted(map(tuple, files.read_periods(spark, str(out)).collect())) == rows


def test_compressed_stage_files_read_back(spark, scratch):
    rows = [("a\tb", 1), ("NA", 2)]
    files.write_stage(spark.createDataFrame(rows, "x string, n bigint"), f"{scratch}/stage", compressed=True)
    assert {p.suffix for p in Path(f"{scratch}/stage").glob("part-*")} == {".gz"}
    assert sorted(files.read_feed(spark, f"{scratch}/stage", {"n": "bigint"}).collect()) == sorted(rows)


def test_a_large_history_without_line_breaks_is_shared_among_tasks(spark, scratch):
    # Made-up histories; the second one has a value that goes on in the next line.
    plain = "".join(f'{i},"a, ""{i}"""\n' for i in range(2000))
    for name, more in (("plain", ""), ("broken", '2000,"one\ntwo"\n')):
        Path(f"{scratch}/{name}.csv").write_text("\ufeffn,text\n" + plain + more, encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        whole = files.read_history_csv(spark, f"{scratch}/plain.csv", {"n": "int"})
        broken = files.read_history_csv(spark, f"{scratch}/broken.csv", {"n": "int"})
        assert whole.rdd.getNumPartitions() > 1
        assert sorted(whole.collect()) == [(i, f'a, "{i}"') for i in range(2000)]
        assert broken.where("n = 2000").first()["text"] == "one\ntwo" and broken.count() == 2001
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_long_export_is_many_files_and_one_csv(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "FILE_RECORDS", 10)
    files.export_csv(spark.range(0, 45, 1, 2), f"{scratch}/long")
    assert len(list(Path(f"{scratch}/long").glob("part-*"))) == 7
    assert _joined(f"{scratch}/long").decode("utf-8-sig").split() == ["id", *map(str, range(45))]


def test_an_export_by_period_is_written_where_its_rows_are(spark, scratch):
    rows = spark.range(40).selectExpr("id", "202401 as load_period").repartition(4)
    files.export_periods(rows, f"{scratch}/periods", [202401])
    assert len(list(Path(f"{scratch}/periods/load_period=202401").glob("part-*"))) == 4
    assert files.read_periods(spark, f"{scratch}/periods").count() == 40
