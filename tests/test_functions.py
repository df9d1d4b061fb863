"""Column functions: fiscal calendar, keys, prices, guards, filters and repairs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedmart.functions import filters, fiscal, repair, text
from feedmart.functions.fiscal import Period


def test_reporting_period_from_run_date():
    assert Period.reporting(dt.date(2022, 1, 10)) == Period(2022, 6)
    assert Period.reporting(dt.date(2022, 7, 3)) == Period(2022, 12)
    assert Period.reporting(dt.date(2022, 8, 31)) == Period(2023, 1)
    assert Period.reporting(dt.date(2024, 1, 15)).folder == "6-2024"
    assert Period.reporting(dt.date(2023, 8, 2)).folder == "1-2024"
    assert Period(2024, 6).label == "06-Dec"
    assert Period(2023, 1).calendar_year == 2022


def test_calendar_columns_for_every_month(spark):
    rows = [(f"{m}-2024",) for m in range(1, 13)]
    df = spark.createDataFrame(rows, "drop_folder string")
    p = fiscal.load_period(F.col("drop_folder"))
    out = df.select(
        p.alias("p"),
        fiscal.fiscal_label(p).alias("label"),
        fiscal.month_name(p).alias("name"),
        fiscal.calendar_month(fiscal.period_month(p)).alias("cm"),
        fiscal.calendar_year(fiscal.period_year(p), fiscal.period_month(p)).alias("cy"),
        fiscal.calendar_quarter(p).alias("cq"),
        fiscal.fiscal_quarter(p).alias("fq"),
        fiscal.period_folder(p).alias("folder"),
    ).orderBy("p").collect()
    labels = [r.label for r in out]
    assert labels == ["01-Jul", "02-Aug", "03-Sep", "04-Oct", "05-Nov", "06-Dec",
                      "07-Jan", "08-Feb", "09-Mar", "10-Apr", "11-May", "12-Jun"]
    assert out[5].name == "December" and out[5].cm == 12
    assert [r.cy for r in out] == [2023] * 6 + [2024] * 6
    assert out[0].cq == "Q3" and out[3].cq == "Q4" and out[6].cq == "Q1" and out[9].cq == "Q2"
    assert [r.fq for r in out] == ["Q1"] * 3 + ["Q2"] * 3 + ["Q3"] * 3 + ["Q4"] * 3
    assert [r.folder for r in out] == [f"{m}-2024" for m in range(1, 13)]
    for r in out:
        assert r.label == Period.from_load_period(r.p).label


def test_keys_prices_and_guards(spark):
    df = spark.createDataFrame(
        [(None, "V2", "$1,299.99", 2, "1-Jul", "node:ms:surface"),
         ("Type1", None, "$1,299.99", 0, "01-Jul", "node:ms:42"),
         ("Type1", "V1", None, 3, '="01-Jul"', None)],
        "t string, v string, price string, qty bigint, label string, topic string",
    )
    out = df.select(
        text.filled_key([F.col("t"), F.col("v")], ["nan", ""]).alias("filled"),
        text.strict_key([F.col("t"), F.col("v")]).alias("strict"),
        text.priced_revenue(F.col("qty"), repair.value_if_positive(F.col("price"), F.col("qty"))).alias("rev"),
        text.guard_text(text.pad_label(text.unguard_text(F.col("label")))).alias("guarded"),
        text.guard_text(F.col("label"), "apostrophe").alias("apos"),
        text.strip_leading(F.col("topic"), "node:ms:").alias("stripped"),
        text.strip_prefix(F.col("topic"), "node:ms:").alias("prefix"),
    ).collect()
    assert [r.filled for r in out] == ["nanV2", "Type1", "Type1V1"]
    assert [r.strict for r in out] == [None, None, "Type1V1"]
    assert out[0].rev == Decimal("2599.98") and out[1].rev is None and out[2].rev is None
    assert [r.guarded for r in out] == ['="01-Jul"'] * 3
    assert out[0].apos == "'1-Jul"
    assert [r.stripped for r in out] == ["urface", "42", None]
    assert [r.prefix for r in out] == ["surface", "42", None]


def test_bad_price_text_fails_unless_lenient(spark):
    # Made-up malformed price text for the test.
    df = spark.createDataFrame([("n/a",)], "p string")
    assert df.select(text.parse_money(F.col("p"), lenient=True).alias("x")).first().x is None
    with pytest.raises(Exception):
        df.select(text.parse_money(F.col("p")).alias("x")).collect()


def test_filter_null_policies(spark):
    # Made-up partner and country values, nulls included, for the test.
    df = spark.createDataFrame(
        [("1World Test", "USA", "A"), ("1WX Lab", "Canada", "B PLEASE_CHECK"), ("Dev Sandbox // DEV", "Chile", None),
         (None, None, "C"), ("Acme", "USA", "D")],
        "p string, c string, prog string",
    )
    assert {r.p for r in filters.exclude_prefix(df, "p", filters.INTERNAL_PREFIXES).collect()} == {"Acme"}
    assert {r.p for r in filters.exclude_prefix_keep_null(df, "p", ["1W"]).collect()} == {"Dev Sandbox // DEV", None, "Acme"}
    assert {r.prog for r in filters.exclude_containing(df, "prog", "PLEASE_CHECK").collect()} == {"A", "C", "D"}
    assert {r.p for r in filters.exclude_value(df, "p", "Dev Sandbox // DEV").collect()} == {"1World Test", "1WX Lab", None, "Acme"}
    assert {r.c for r in filters.keep_values(df, "c", ["USA", "Canada"]).collect()} == {"USA", "Canada"}
    assert filters.require_value(df, "p").count() == 4


def test_audit_threshold_is_strict(spark):
    df = spark.createDataFrame([(None, 1000), (None, 1001), ("A", 5000), (None, None)], "p string, n bigint")
    assert [r.n for r in filters.audit_missing_names(df, "p", "n", 1000, ["n"]).collect()] == [1001]


def test_country_repair_order(spark):
    # Made-up registered and access countries for the test.
    df = spark.createDataFrame(
        [("Taiwan", "USA"), (None, "Russia"), ("Korea, South", "Japan"), ("South Korea", None), (None, None)],
        "reg string, acc string",
    )
    out = [r.x for r in df.select(repair.repaired_country(F.col("reg"), F.col("acc")).alias("x")).collect()]
    assert out == ["United States", "Russian Federation", "Korea South", "Korea South", None]


def test_overrides_and_names(spark):
    df = spark.createDataFrame([("s1", "old", "x"), ("s2", None, "y"), ("s3", "keep", "z")], "sub string, p string, c string")
    out = repair.override_by_key(df, "sub", {"s1": {"p": "New", "c": "C1"}, "s2": {"p": "Other"}}).orderBy("sub").collect()
    assert [(r.p, r.c) for r in out] == [("New", "C1"), ("Other", "y"), ("keep", "z")]
    names = spark.createDataFrame([("orig", "xxx"), ("orig", None), ("orig", "Spring")], "o string, m string")
    got = [r.x for r in names.select(repair.prefer_mapped_name(F.col("o"), F.col("m")).alias("x")).collect()]
    assert got == ["orig", "orig", "Spring"]
