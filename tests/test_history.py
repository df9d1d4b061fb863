"""History tables: per-period replace, empty reruns, schema drift, as-of reads, ledgered loads."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from feedmart.plans import runner
from feedmart.plans.runner import FeedStore
from feedmart.sources.history import PeriodTable


def _rows(spark, data, schema="load_period int, v string"):
    return spark.createDataFrame(data, schema)


def test_rerun_replaces_only_its_period(spark, scratch):
    t = PeriodTable(spark, f"{scratch}/h")
    t.replace_periods(_rows(spark, [(202401, "a"), (202402, "b")]), [202401, 202402])
    t.replace_periods(_rows(spark, [(202402, "b2"), (202402, "b3")]), [202402])
    t.replace_periods(_rows(spark, [(202402, "b2"), (202402, "b3")]), [202402])
    got = sorted((r.load_period, r.v) for r in t.read().collect())
    assert got == [(202401, "a"), (202402, "b2"), (202402, "b3")]


def test_empty_rerun_empties_the_period(spark, scratch):
    t = PeriodTable(spark, f"{scratch}/h")
    t.replace_periods(_rows(spark, [(202401, "a"), (202402, "b")]), [202401, 202402])
    t.replace_period(_rows(spark, []), 202402)
    assert sorted((r.load_period, r.v) for r in t.read().collect()) == [(202401, "a")]
    t.replace_periods(_rows(spark, [(202401, "a2")]), [202401, 202403])
    assert sorted((r.load_period, r.v) for r in t.read().collect()) == [(202401, "a2")]
    t.replace_periods(_rows(spark, [(202402, "c"), (202403, "d")]), [202401, 202402, 202403])
    assert t.periods() == [202402, 202403]
    t.replace_periods(_rows(spark, []), [202402])
    assert t.periods() == [202403]


def test_new_column_reads_null_in_old_periods(spark, scratch):
    t = PeriodTable(spark, f"{scratch}/h")
    t.replace_periods(_rows(spark, [(202401, "a")]), [202401])
    t.replace_periods(_rows(spark, [(202402, "b", "x")], "load_period int, v string, extra string"), [202402])
    got = sorted((r.load_period, r.v, r.extra) for r in t.read().collect())
    assert got == [(202401, "a", None), (202402, "b", "x")]


def test_rows_are_written_where_they_are(spark, scratch):
    t = PeriodTable(spark, f"{scratch}/h")
    t.replace_periods(spark.range(40).selectExpr("id", "202401 as load_period").repartition(4), [202401])
    assert len(list(Path(t.partition_path(202401)).glob("part-*"))) == 4
    assert t.read().count() == 40


def test_a_task_keeps_the_files_of_its_periods_open(spark, scratch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    try:
        for given, then in (("0", "100"), ("7", "7")):
            spark.conf.set(setting, given)
            PeriodTable(spark, f"{scratch}/h").replace_periods(_rows(spark, [(202402, "b"), (202401, "a"), (202402, "c")]), [202401, 202402])
            assert spark.conf.get(setting) == then
            assert PeriodTable(spark, f"{scratch}/h").read().count() == 3
    finally:
        spark.conf.set(setting, before)


def test_a_load_can_leave_the_dashboard_export_to_a_later_one(spark, scratch):
    store, rows = FeedStore(spark, f"{scratch}/f"), _rows(spark, [(202401, "a")])
    runner.load(store, rows, [202401], bi_own=lambda r: r, publish=False)
    assert store.bi.periods() == [202401] and not Path(store.bi_export_path).exists()
    runner.load(store, rows, [202401], bi_own=lambda r: r)
    assert Path(store.bi_export_path).exists()


def test_as_of_reads_history_after_a_period(spark, scratch):
    t = PeriodTable(spark, f"{scratch}/h")
    t.replace_periods(_rows(spark, [(202401, "a"), (202402, "b"), (202403, "c")]), [202401, 202402, 202403])
    assert sorted(r.v for r in t.as_of(202402).collect()) == ["a", "b"]
