"""Lists for the front desk: open co-payments, and why appointments are cancelled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions import days_between, period_start

CO_PAYMENT_DATE = dt.date(2026, 12, 31)


def co_payment_follow_up(receipts: DataFrame, states: DataFrame, as_of: dt.date = CO_PAYMENT_DATE) -> DataFrame:
    """Prescriptions whose patient co-payment is still open, most reminded and oldest first.

    A status that is known to be settled closes a prescription; an unknown or
    missing one does not. Missing amounts and reminders count as 0.
    """
    named = states.select(
        F.col("Status").alias("supplementary_payment_status"), F.col("Bezeichnung").alias("status_name"), F.col("Offen").alias("is_open")
    )
    due = F.coalesce("supplementary_payment", F.lit(0).cast("decimal(10,4)"))
    received = F.coalesce("supplementary_payment_amount", F.lit(0).cast("decimal(12,2)"))
    open_receipts = receipts.withColumn("open_amount", due - received).where("open_amount > 0")
    joined = open_receipts.join(named, "supplementary_payment_status", "left").where("is_open IS NULL OR is_open != 0")
    return joined.select(
        "receipt_id",
        "receipt_date",
        "employee_short",
        "supplementary_payment_status",
        "status_name",
        F.coalesce("supplementary_payment_reminder", F.lit(0)).alias("reminders"),
        days_between(F.col("receipt_date"), F.lit(as_of)).cast("int").alias("days_since_receipt"),
        "open_amount",
    ).orderBy(F.desc("reminders"), F.desc_nulls_last("days_since_receipt"), "receipt_id")


def cancellation_reasons_by_month(appointments: DataFrame) -> DataFrame:
    """Cancelled appointments and their lost value per month and reason, whatever the reason's case and outer spaces."""
    reason = F.regexp_replace(F.lower("comment"), r"(?U)^\s+|\s+$", "")
    return (
        appointments.where("is_cancelled")
        .groupBy(period_start("appointment_date").alias("appointment_month"), F.when(reason != "", reason).alias("reason"))
        .agg(F.count(F.lit(1)).alias("cancelled_appointments"), F.sum("gross_value").alias("lost_gross_value"))
    )
