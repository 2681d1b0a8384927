"""The dashboard's reports, computed from the serving copies and published.

A dashboard reads small, precomputed result tables instead of scanning the
appointment fact on every page view. This job computes the twelve dashboard
reports from the published serving copies of the appointment fact and the
prescription summary, then publishes each as ``reports/<name>`` with the
same versions as every other table.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.plans import reports
from clinicflow.plans.cube import monthly_practice_cube, monthly_reports
from clinicflow.plans.pipeline import (
    RAW_TABLES,
    SERVING_TABLES,
    export_serving_from,
    refresh_marts_from,
    resolve_root,
    run_concurrently,
)
from clinicflow.plans.practice import PracticeData
from clinicflow.sources.store import Published, read_table, replace_table, table_exists


def dashboard_reports(fact: DataFrame, dim: DataFrame, as_of: dt.date | None = None) -> dict[str, DataFrame]:
    """The twelve dashboard reports over the appointment fact and the prescription summary."""
    return {
        "kpi_appointments_to_date": reports.kpi_appointments_to_date(fact, as_of),
        "kpi_gross_value_to_date": reports.kpi_gross_value_to_date(fact, as_of),
        "kpi_open_gross_value": reports.kpi_open_gross_value(fact, as_of),
        "kpi_new_receipts": reports.kpi_new_receipts(fact, as_of),
        "kpi_appointments_full_month": reports.kpi_appointments_full_month(fact, as_of),
        "monthly_appointments_by_employee": reports.monthly_appointments_by_employee(fact),
        "weekly_appointments_by_employee": reports.weekly_appointments_by_employee(fact, as_of),
        "monthly_gross_value_by_employee": reports.monthly_gross_value_by_employee(fact),
        "average_gross_value_by_employee": reports.average_gross_value_by_employee(fact),
        "monthly_payer_mix": reports.monthly_payer_mix(fact),
        "treatment_cadence_by_employee": reports.treatment_cadence_by_employee(dim),
        "unbilled_receipts": reports.unbilled_receipts(fact),
    }


def publish_dashboard_from(spark: SparkSession, root: str, as_of: dt.date | None = None) -> list[Published]:
    """Compute the dashboard reports from the serving copies under ``root`` and publish them."""
    fact = read_table(spark, root, "serving", "fct_receipts_to_appointments")
    dim = read_table(spark, root, "serving", "dim_receipts")
    cube = replace_table(monthly_practice_cube(fact), root, "reports", "monthly_practice_cube")
    found = dashboard_reports(fact, dim, as_of)
    for name, report in monthly_reports(spark.read.parquet(cube.path)).items():  # one scan of the fact for all of them
        kinds = found[name].schema
        found[name] = report.select(*[F.col(c.name).cast(c.dataType) for c in kinds])
    tasks = {name: partial(replace_table, df, root, "reports", name) for name, df in found.items()}
    return list(run_concurrently(tasks).values())


def publish_dashboard_reports(
    spark: SparkSession, source_dir: str, root: str | None = None, as_of: dt.date | None = None
) -> DataFrame:
    """Publish the dashboard's report tables; one row per report with its rows.

    Builds and exports the serving copies first if they were never published.
    """
    root = resolve_root(spark, source_dir, root)
    if not all(table_exists(spark, root, "serving", name) for name in SERVING_TABLES):
        if not all(table_exists(spark, root, "core", name) for name in SERVING_TABLES):
            data = PracticeData(spark, source_dir)
            refresh_marts_from({name: data.raw(name) for name in RAW_TABLES}, root)
        export_serving_from(root, spark)
    published = publish_dashboard_from(spark, root, as_of)
    return spark.createDataFrame([(p.name, p.row_count) for p in published], "report_name string, row_count bigint")
