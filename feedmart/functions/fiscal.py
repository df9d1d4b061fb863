"""Fiscal calendar.

The fiscal year runs July to June and is named for the calendar year it ends
in, so fiscal month 1 is July and fiscal month 6 is December. A delivery
folder is named ``<fiscal month>-<fiscal year>`` without padding
(``1-2024`` reports July 2023).

Everything here is a plain ``Column`` expression so that one plan can stamp
one period or a whole backfill: the period comes from each row's folder,
never from the clock.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """One reporting period, identified by fiscal year and fiscal month."""

    fiscal_year: int
    fiscal_month: int

    def __post_init__(self) -> None:
        if not 1 <= self.fiscal_month <= 12:
            raise ValueError(f"fiscal month out of range: {self.fiscal_month}")

    @property
    def folder(self) -> str:
        return f"{self.fiscal_month}-{self.fiscal_year}"

    @property
    def load_period(self) -> int:
        return self.fiscal_year * 100 + self.fiscal_month

    @property
    def calendar_month(self) -> int:
        return (self.fiscal_month + 5) % 12 + 1

    @property
    def calendar_year(self) -> int:
        return self.fiscal_year - 1 if self.fiscal_month <= 6 else self.fiscal_year

    @property
    def label(self) -> str:
        abbr = _dt.date(self.calendar_year, self.calendar_month, 1).strftime("%b")
        return f"{self.fiscal_month:02d}-{abbr}"

    @classmethod
    def from_folder(cls, folder: str) -> "Period":
        month, year = folder.split("-")
        return cls(int(year), int(month))

    @classmethod
    def from_load_period(cls, load_period: int) -> "Period":
        return cls(load_period // 100, load_period % 100)

    @classmethod
    def reporting(cls, run_date: _dt.date) -> "Period":
        """The period a run on ``run_date`` reports: the calendar month before it."""
        first = run_date.replace(day=1) - _dt.timedelta(days=1)
        fiscal_month = (first.month + 5) % 12 + 1
        fiscal_year = first.year + 1 if first.month >= 7 else first.year
        return cls(fiscal_year, fiscal_month)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def folder_month(folder: Column | str) -> Column:
    """Fiscal month number of a ``m-y`` folder name."""
    return F.split_part(_c(folder), F.lit("-"), F.lit(1)).cast("int")


def folder_year(folder: Column | str) -> Column:
    """Fiscal year of a ``m-y`` folder name."""
    return F.split_part(_c(folder), F.lit("-"), F.lit(2)).cast("int")


def load_period(folder: Column | str) -> Column:
    """``fiscal_year * 100 + fiscal_month``: the history partition key."""
    return folder_year(folder) * 100 + folder_month(folder)


def period_folder(period: Column | str) -> Column:
    """Inverse of :func:`load_period`: the unpadded ``m-y`` folder key."""
    p = _c(period)
    return F.concat_ws("-", (p % 100).cast("string"), F.floor(p / 100).cast("string"))


def period_year(period: Column | str) -> Column:
    return F.floor(_c(period) / 100).cast("int")


def period_month(period: Column | str) -> Column:
    return (_c(period) % 100).cast("int")


def month_index(period: Column | str) -> Column:
    """Number of a fiscal month in an unbroken count, so that neighbouring months differ by one."""
    return (period_year(period) * 12 + period_month(period) - 1).cast("int")


def index_period(index: Column | str) -> Column:
    """Inverse of :func:`month_index`: the ``load_period`` of a month number."""
    i = _c(index)
    return (F.floor(i / 12) * 100 + i % 12 + 1).cast("int")


def calendar_month(fiscal_month: Column) -> Column:
    """Calendar month 1-12 of a fiscal month (1 is July)."""
    return ((fiscal_month + 5) % 12 + 1).cast("int")


def calendar_year(fiscal_year: Column, fiscal_month: Column) -> Column:
    """Calendar year of the reported month: July-December fall in the year before."""
    return F.when(fiscal_month <= 6, fiscal_year - 1).otherwise(fiscal_year).cast("int")


def month_start(period: Column | str) -> Column:
    """First day of the reported calendar month of a ``load_period``."""
    fy, fm = period_year(period), period_month(period)
    return F.make_date(calendar_year(fy, fm), calendar_month(fm), F.lit(1))


def month_abbr(period: Column | str) -> Column:
    """English three-letter calendar month (``Jul``)."""
    return F.date_format(month_start(period), "MMM")


def month_name(period: Column | str) -> Column:
    """Full English calendar month name (``December``)."""
    return F.date_format(month_start(period), "MMMM")


def fiscal_label(period: Column | str) -> Column:
    """Report label: two-digit fiscal month, ``-``, month abbreviation (``06-Dec``)."""
    return F.concat(F.lpad(period_month(period).cast("string"), 2, "0"), F.lit("-"), month_abbr(period))


def label_number(period: Column | str) -> Column:
    """The padded number part of the label, as text (``06``)."""
    return F.lpad(period_month(period).cast("string"), 2, "0")


def calendar_quarter(period: Column | str) -> Column:
    """``Q`` plus the calendar quarter of the reported month."""
    return F.concat(F.lit("Q"), F.quarter(month_start(period)).cast("string"))


def fiscal_quarter(period: Column | str) -> Column:
    """``Q`` plus the fiscal quarter, ceil(fiscal month / 3)."""
    return F.concat(F.lit("Q"), F.ceil(period_month(period) / 3).cast("int").cast("string"))


def fiscal_year_col(period: Column | str) -> Column:
    return period_year(period)


def reporting_period(as_of: Column) -> tuple[Column, Column]:
    """Fiscal (year, month) of the calendar month before a run date column."""
    shifted = F.add_months(as_of, 5)
    return F.year(shifted), F.month(shifted)
