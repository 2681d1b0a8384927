"""Shares, running totals and orderings.

Windows here always run on already-aggregated rows (one row per period and
category), so a window partition holds at most a few hundred rows even when
the underlying table is huge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.values import safe_ratio


def share_of_total(df: DataFrame, partition: Sequence[str], value: str, name: str = "share") -> DataFrame:
    """Each row's share of its partition's total (a 100% stacked chart's heights)."""
    w = Window.partitionBy(*partition)
    return df.withColumn(name, safe_ratio(F.col(value), F.sum(value).over(w)))


def order_treatment_history(fact: DataFrame) -> DataFrame:
    """By prescription, then appointment date with NULLs first, then appointment id."""
    return fact.orderBy(
        F.asc("receipt_id"), F.asc_nulls_first("appointment_date"), F.asc_nulls_first("appointment_id")
    )


def order_by_completion(df: DataFrame, done: str, planned: str, tie_break: str | None = None) -> DataFrame:
    """Most complete first: ``done / planned`` descending, undefined ratios last.

    Many rows share a ratio (1.0 above all); ``tie_break`` gives the sort a
    unique key, so its range partitioning can split a large tie.
    """
    order = [safe_ratio(F.col(done), F.col(planned)).desc_nulls_last()]
    if tie_break is not None:
        order.append(F.asc_nulls_first(tie_break))
    return df.orderBy(*order)


def rank_categories(df: DataFrame, value: str | Column, key: str) -> DataFrame:
    """Largest measure first, ties by key."""
    value = F.col(value) if isinstance(value, str) else value
    return df.orderBy(value.desc_nulls_last(), F.asc_nulls_first(key))
