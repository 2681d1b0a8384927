"""Held appointments by month, employee and payer class with all subtotals, as one source for the monthly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions import payer_class, period_start
from clinicflow.operators import not_cancelled, share_of_total

DIMENSIONS = {"month": "appointment_month", "employee": "appointment_employee_short", "payer": "receipt_type"}


def monthly_practice_cube(fact: DataFrame) -> DataFrame:
    """Appointments, prescriptions and gross value for every subset of month, employee and payer class.

    ``level`` names the subset; dimensions outside it are NULL, which is also a
    value of its own inside it. Appointments are first summed up per
    prescription, so the eight groupings work on few rows.
    """
    month, payer = period_start("appointment_date").alias("appointment_month"), payer_class("receipt_type").alias("receipt_type")
    summed = not_cancelled(fact).groupBy(month, "appointment_employee_short", payer, "receipt_id").agg(
        F.count(F.lit(1)).alias("appointments"), F.sum("appointment_gross_value").alias("gross")
    )
    names = F.concat_ws("+", *[F.when(F.grouping(column) == 0, F.lit(name)) for name, column in DIMENSIONS.items()])
    return summed.cube(*DIMENSIONS.values()).agg(
        F.coalesce(F.nullif(names, F.lit("")), F.lit("total")).alias("level"),
        F.coalesce(F.sum("appointments"), F.lit(0)).alias("number_of_appointments"),
        F.count_distinct("receipt_id").alias("receipts"),
        F.sum("gross").cast("decimal(20,4)").alias("gross_value"),
    ).where("number_of_appointments > 0").select("level", *DIMENSIONS.values(), "number_of_appointments", "receipts", "gross_value")


def monthly_reports(cube: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's monthly reports, read off the cube."""
    by_employee, by_payer = cube.where("level = 'month+employee'"), cube.where("level = 'month+payer'")
    payers = by_payer.select("appointment_month", "receipt_type", F.col("number_of_appointments").alias("appointments"))
    return {
        "monthly_appointments_by_employee": by_employee.select("appointment_month", "appointment_employee_short", "number_of_appointments"),
        "monthly_gross_value_by_employee": by_employee.select(
            "appointment_month", "appointment_employee_short", F.col("gross_value").alias("appointment_gross_value")
        ),
        "monthly_payer_mix": share_of_total(payers, ["appointment_month"], "appointments", "share"),
    }
