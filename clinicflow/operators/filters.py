"""Row filters used by the reports. All are plain predicates that Catalyst can
push into the Parquet scan or through joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.dates import as_of_date


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select source columns under new names, in the mapping's order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def not_cancelled(df: DataFrame, flag: str = "is_cancelled") -> DataFrame:
    """Held appointments only. A NULL flag (a prescription without appointments) is dropped too."""
    return df.where(~F.col(flag))


def cancelled(df: DataFrame, flag: str = "is_cancelled") -> DataFrame:
    """Cancelled appointments only; a NULL flag is dropped."""
    return df.where(F.col(flag))


def uninvoiced(df: DataFrame, col: str = "invoice_number") -> DataFrame:
    """Rows not yet billed (no invoice number)."""
    return df.where(F.col(col).isNull())


def with_employee(df: DataFrame, col: str) -> DataFrame:
    """Rows that name an employee."""
    return df.where(F.col(col).isNotNull())


def on_or_after(df: DataFrame, col: str, start: dt.date | Column) -> DataFrame:
    """Inclusive lower date bound; there is deliberately no upper bound (future bookings count)."""
    start_col = F.lit(start) if isinstance(start, dt.date) else start
    return df.where(F.col(col) >= start_col)


def through_day_of_month(df: DataFrame, col: str, as_of: dt.date | None) -> DataFrame:
    """Keep days 1 to ``as_of``'s day number in every month, for like-for-like month comparison."""
    return df.where(F.dayofmonth(F.col(col)) <= F.dayofmonth(as_of_date(as_of)))


def in_calendar_year(df: DataFrame, col: str, as_of: dt.date | None) -> DataFrame:
    """Keep dates in ``as_of``'s calendar year, future dates included."""
    return df.where(F.year(F.col(col)) == F.year(as_of_date(as_of)))
