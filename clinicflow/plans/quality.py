"""Data-quality checks on the staged tables: key uniqueness and completeness.

A check's failure count is the number of *distinct values* occurring more
than once (unique) or the number of NULL rows (not_null). Both checks of one
column come from a single aggregation: group by the column (partially
aggregated per task, so a hot value costs one row per task), then count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    table_name: str
    column_name: str
    check_name: str  # "unique" or "not_null"
    severity: str = "error"  # "error" or "warn"
    warn_after: int = 0  # failures above this warn
    error_after: int = 0  # failures above this are an error (only at severity "error")


def _key_checks(table: str, column: str) -> list[Check]:
    return [Check(table, column, "unique"), Check(table, column, "not_null")]


# The eleven checks on the staged tables: primary keys unique and present, and
# the invoices' prescription number unique as a warning only.
STAGING_CHECKS: list[Check] = [
    *_key_checks("stg_employees", "employee_id"),
    *_key_checks("stg_appointments", "appointment_id"),
    *_key_checks("stg_receipts", "receipt_id"),
    *_key_checks("stg_invoices", "invoice_id"),
    Check("stg_invoices", "receipt_id", "unique", severity="warn"),
    *_key_checks("stg_invoice_line_items", "invoice_line_item_id"),
]


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur more than once, with their row counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def grade(failures: F.Column, check: Check) -> F.Column:
    """pass, warn or error. A warn-severity check never becomes an error."""
    status = F.when(failures > F.lit(check.warn_after), F.lit("warn")).otherwise(F.lit("pass"))
    if check.severity == "error":
        status = F.when(failures > F.lit(check.error_after), F.lit("error")).otherwise(status)
    return status


def _column_failures(df: DataFrame, col: str) -> DataFrame:
    """One row: duplicated distinct values and NULL rows of ``col``."""
    per_value = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.count(F.when(F.col(col).isNotNull() & (F.col("n") > 1), 1)).alias("unique"),
        F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("not_null"),
    )


def quality_report(tables: Mapping[str, DataFrame], checks: Sequence[Check] = tuple(STAGING_CHECKS)) -> DataFrame:
    """One row per check: failures and status. Only this small report is ever collected.

    Each checked column is aggregated once; its unique and not_null counts are
    then unpivoted into one row per check.
    """
    columns: dict[tuple[str, str], list[Check]] = {}
    for check in checks:
        columns.setdefault((check.table_name, check.column_name), []).append(check)
    parts = []
    for (table, col), col_checks in columns.items():
        failures = _column_failures(tables[table].select(col), col)
        rows = F.array(
            *[
                F.struct(
                    F.lit(check.check_name).alias("check_name"),
                    F.lit(check.severity).alias("severity"),
                    F.col(check.check_name).alias("failures"),
                    grade(F.col(check.check_name), check).alias("status"),
                )
                for check in col_checks
            ]
        )
        parts.append(
            failures.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.explode(rows).alias("c"))
            .select("table_name", "column_name", "c.check_name", "c.severity", "c.failures", "c.status")
        )
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def duplicate_key_values(tables: Mapping[str, DataFrame], checks: Sequence[Check] = tuple(STAGING_CHECKS)) -> DataFrame:
    """Every value that breaks a uniqueness check, with how often it occurs."""
    parts = []
    for check in checks:
        if check.check_name != "unique":
            continue
        dups = check_unique(tables[check.table_name].select(check.column_name), check.column_name)
        parts.append(
            dups.select(
                F.lit(check.table_name).alias("table_name"),
                F.lit(check.column_name).alias("column_name"),
                F.col(check.column_name).cast("bigint").alias("key_value"),
                "occurrences",
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

