"""Core tables: the appointment fact, the accounting fact and the prescription summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions import blank_to_null, days_between, exact_ratio, flag, to_days_average
from clinicflow.operators import keep_left_join, not_cancelled, with_employee

RECEIPTS_TO_APPOINTMENTS_COLUMNS = [
    "receipt_id",
    "appointment_id",
    "invoice_number",
    "receipt_date",
    "appointment_date",
    "receipt_employee_short",
    "appointment_employee_short",
    "insurance_name",
    "receipt_type",
    "number_of_treatments",
    "number_of_appointments",
    "number_of_cancellations",
    "is_receipt_incomplete",
    "appointment_type",
    "is_cancelled",
    "is_house_call",
    "is_retirement_home",
    "appointment_gross_value",
    "appointment_supplementary_value",
    "receipt_gross_value",
    "receipt_net_value",
    "receipt_supplementary_value",
    "receipt_flat_rate",
]


def receipt_side(receipts: DataFrame) -> DataFrame:
    """Prescription columns of the appointment fact."""
    return receipts.select(
        "receipt_id",
        "invoice_number",
        "receipt_date",
        blank_to_null("employee_short").alias("receipt_employee_short"),
        "insurance_name",
        "receipt_type",
        "number_of_treatments",
        "number_of_appointments",
        "number_of_cancellations",
        flag(
            F.col("invoice_number").isNotNull() & (F.col("number_of_appointments") < F.col("number_of_treatments"))
        ).alias("is_receipt_incomplete"),
        "is_house_call",
        "is_retirement_home",
        F.col("gross_amount").alias("receipt_gross_value"),
        F.col("net_amount").alias("receipt_net_value"),
        F.col("supplementary_payment").alias("receipt_supplementary_value"),
        F.col("flat_rate").alias("receipt_flat_rate"),
    )


def appointment_side(appointments: DataFrame) -> DataFrame:
    """Appointment columns of the appointment fact."""
    return appointments.select(
        "receipt_id",
        "appointment_id",
        "appointment_date",
        blank_to_null("employee_short").alias("appointment_employee_short"),
        "appointment_type",
        "is_cancelled",
        F.col("gross_value").alias("appointment_gross_value"),
        F.col("supplementary_value").alias("appointment_supplementary_value"),
    )


def fct_receipts_to_appointments(receipts: DataFrame, appointments: DataFrame) -> DataFrame:
    """Every prescription once per appointment, or once with empty appointment columns.

    Appointments that belong to no known prescription (the placeholder 0
    included) are dropped. Both employee codes turn an exact ``''`` into NULL.
    Prescription amounts repeat on each appointment row and must not be summed
    over appointments.
    """
    joined = keep_left_join(receipt_side(receipts), appointment_side(appointments), "receipt_id")
    return joined.select(*RECEIPTS_TO_APPOINTMENTS_COLUMNS)


def changed_receipts(receipts: DataFrame, appointments: DataFrame, since: dt.date) -> DataFrame:
    """``receipt_id`` of every prescription that changed, itself or one of its appointments, on or after ``since``.

    A row without a change date counts as changed.
    """
    recent = F.coalesce(F.col("updated_at") >= F.lit(since), F.lit(True))
    return receipts.where(recent).select("receipt_id").union(appointments.where(recent).select("receipt_id")).distinct()


ACCOUNTING_DOCUMENTS_COLUMNS = [
    "invoice_id",
    "invoice_number",
    "is_cancellation",
    "cancellation_invoice_number",
    "invoice_date",
    "due_date",
    "first_dunning_date",
    "second_dunning_date",
    "third_dunning_date",
    "invoice_recipient_type",
    "recipient_name",
    "invoice_status",
    "total_gross",
    "partial_payment",
    "deduction",
    "receipt_id",
    "patient_name",
    "patient_year_of_birth",
    "patient_age",
    "insurance_name",
    "line_total_gross",
    "supplement",
    "total_net",
    "own_share",
    "flat_rate",
]


def fct_accounting_documents(invoices: DataFrame, lines: DataFrame, ordered: bool = False) -> DataFrame:
    """Every invoice once per line with the same invoice number, or once without lines.

    The number is matched exactly, so blank draft numbers match every blank
    line (many to many) and NULL matches nothing. The prescription comes from
    the line; the invoice's own prescription number is unreliable. Invoice
    amounts repeat per line and the flat fee repeats on every line of a
    prescription: neither is additive. With ``ordered`` the rows are sorted by
    invoice id, then line id, both descending (the line id is not output).
    """
    i = invoices.select(
        "invoice_id",
        "invoice_number",
        F.col("cancellation_invoice_number").isNotNull().alias("is_cancellation"),
        "cancellation_invoice_number",
        "invoice_date",
        "due_date",
        "first_dunning_date",
        "second_dunning_date",
        "third_dunning_date",
        "invoice_recipient_type",
        "recipient_name",
        "invoice_status",
        "total_gross",
        "partial_payment",
        "deduction",
    )
    line = lines.select(
        "invoice_number",
        "invoice_line_item_id",
        "receipt_id",
        "patient_name",
        "patient_year_of_birth",
        "patient_age",
        "insurance_name",
        F.col("total_gross").alias("line_total_gross"),
        "supplement",
        "total_net",
        "own_share",
        "flat_rate",
    )
    joined = keep_left_join(i, line, "invoice_number")
    if ordered:
        joined = joined.orderBy(F.desc("invoice_id"), F.desc_nulls_last("invoice_line_item_id"))
    return joined.select(*ACCOUNTING_DOCUMENTS_COLUMNS)


DIM_RECEIPTS_COLUMNS = [
    "receipt_id",
    "appointment_employee_short",
    "number_of_treatments",
    "number_of_appointments",
    "appointment_count",
    "first_appointment_date",
    "last_appointment_date",
    "days_between_first_and_last_appointment",
    "average_days_between_appointments",
]


def dim_receipts(fact: DataFrame) -> DataFrame:
    """Per prescription and treating employee: held appointments, first and last date, spacing.

    ``average_days_between_appointments`` divides the span by the number of
    dated appointments (not by the number of gaps), rounded half up to four
    places. A prescription treated by two employees has two rows.
    """
    held = with_employee(not_cancelled(fact), "appointment_employee_short")
    grouped = held.groupBy(
        "receipt_id", "appointment_employee_short", "number_of_treatments", "number_of_appointments"
    ).agg(
        F.count("appointment_date").alias("appointment_count"),
        F.min("appointment_date").alias("first_appointment_date"),
        F.max("appointment_date").alias("last_appointment_date"),
    )
    span = days_between("first_appointment_date", "last_appointment_date")
    return grouped.select(
        "receipt_id",
        "appointment_employee_short",
        "number_of_treatments",
        "number_of_appointments",
        "appointment_count",
        "first_appointment_date",
        "last_appointment_date",
        span.alias("days_between_first_and_last_appointment"),
        to_days_average(exact_ratio(span, F.col("appointment_count"))).alias("average_days_between_appointments"),
    )
