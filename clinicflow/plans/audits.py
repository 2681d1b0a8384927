"""Consistency audits: rows that fall out of the core joins, stale counters,
unknown codes and exported duplicates.

Counting per prescription is done by aggregating the appointments first
(partially, on every executor) and joining the small per-key result, so the
placeholder prescription key on many appointments never reaches a join as a
hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions import (
    PAYER_CLASSES,
    PLAUSIBLE_APPOINTMENT_FLOOR,
    days_between,
    period_start,
    safe_ratio,
    serial_date_floor,
    to_flag,
    to_money,
)

# An appointment changed more than this many days after it took place is a late edit.
LATE_EDIT_DAYS = 30


def _appointment_counts(appointments: DataFrame) -> DataFrame:
    return appointments.groupBy("receipt_id").agg(
        F.count(F.when(~F.col("is_cancelled"), 1)).alias("counted_appointments"),
        F.count(F.when(F.col("is_cancelled"), 1)).alias("counted_cancellations"),
    )


def incomplete_invoiced_receipts(receipts: DataFrame, appointments: DataFrame) -> DataFrame:
    """Invoiced prescriptions whose stored appointment counter is below the prescribed treatments."""
    incomplete = receipts.where(
        F.col("invoice_number").isNotNull() & (F.col("number_of_appointments") < F.col("number_of_treatments"))
    )
    counts = _appointment_counts(appointments).select("receipt_id", "counted_appointments")
    joined = incomplete.join(counts, "receipt_id", "left")
    return joined.select(
        "receipt_id",
        "invoice_number",
        "number_of_treatments",
        "number_of_appointments",
        (F.col("number_of_treatments") - F.col("number_of_appointments")).alias("missing_appointments"),
        F.coalesce(F.col("counted_appointments"), F.lit(0)).alias("held_appointments"),
    )


def receipt_counter_mismatch(receipts: DataFrame, appointments: DataFrame) -> DataFrame:
    """Prescriptions whose stored appointment or cancellation counters disagree with the appointment rows."""
    counts = _appointment_counts(appointments)
    joined = receipts.select("receipt_id", "number_of_appointments", "number_of_cancellations").join(
        counts, "receipt_id", "left"
    )
    held = F.coalesce(F.col("counted_appointments"), F.lit(0))
    off = F.coalesce(F.col("counted_cancellations"), F.lit(0))
    mismatch = F.coalesce(F.col("number_of_appointments") != held, F.lit(True)) | F.coalesce(
        F.col("number_of_cancellations") != off, F.lit(True)
    )
    return joined.where(mismatch).select(
        "receipt_id",
        "number_of_appointments",
        held.alias("counted_appointments"),
        "number_of_cancellations",
        off.alias("counted_cancellations"),
    )


def appointments_without_receipt(appointments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Appointments whose prescription is unknown (placeholder 0, deleted, or NULL)."""
    orphans = appointments.join(receipts.select("receipt_id"), "receipt_id", "left_anti")
    return orphans.select("appointment_id", "receipt_id", "appointment_date", "employee_short", "is_cancelled", "gross_value")


def receipts_without_appointments(receipts: DataFrame, appointments: DataFrame) -> DataFrame:
    """Prescriptions with no appointment row at all."""
    keys = appointments.select("receipt_id").where(F.col("receipt_id").isNotNull()).distinct()
    lonely = receipts.join(keys, "receipt_id", "left_anti")
    return lonely.select(
        "receipt_id", "receipt_date", "invoice_number", "employee_short", "number_of_treatments", "number_of_appointments"
    )


def invoice_lines_without_invoice(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoice lines whose invoice number matches no invoice (NULL numbers included)."""
    numbers = invoices.select("invoice_number").where(F.col("invoice_number").isNotNull()).distinct()
    orphans = lines.join(numbers, "invoice_number", "left_anti")
    return orphans.select("invoice_line_item_id", "invoice_number", "receipt_id", "invoice_date", "total_gross")


def implausible_appointment_dates(src_appointments: DataFrame) -> DataFrame:
    """Source appointments whose date is missing or before the plausibility floor."""
    raw_date = F.col("Datum")
    bad = src_appointments.where(raw_date.isNull() | (raw_date < F.lit(PLAUSIBLE_APPOINTMENT_FLOOR)))
    reason = F.when(raw_date.isNull() | (raw_date == 0), F.lit("missing")).otherwise(F.lit("before_floor"))
    return bad.select(
        F.col("Nr").alias("appointment_id"),
        F.col("REZ_Nr").alias("receipt_id"),
        raw_date.alias("raw_date"),
        reason.alias("reason"),
    )


def unknown_employee_codes(appointments: DataFrame, receipts: DataFrame, employees: DataFrame) -> DataFrame:
    """Employee codes on appointments or prescriptions that match no staff code (exact text)."""

    def used(df: DataFrame, table: str) -> DataFrame:
        codes = df.where(F.col("employee_short").isNotNull() & (F.col("employee_short") != F.lit("")))
        return codes.groupBy(F.lit(table).alias("source_table"), "employee_short").agg(F.count(F.lit(1)).alias("rows"))

    counted = used(appointments, "appointments").unionByName(used(receipts, "receipts"))
    staff = employees.select("employee_short").where(F.col("employee_short").isNotNull()).distinct()
    return counted.join(staff, "employee_short", "left_anti").select("source_table", "employee_short", "rows")


def row_digest(columns: list[str]) -> Column:
    """One digest over several columns: equal for equal rows only, NULL and blank kept apart.

    Grouping by it keeps patients' data out of shuffle files.
    """
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def repeated_invoice_lines(src_lines: DataFrame) -> DataFrame:
    """Invoice lines exported more than once as identical rows (all columns equal, NULL equal to NULL)."""
    digests = src_lines.select("Nr", row_digest(src_lines.columns).alias("digest"))
    copies = digests.groupBy("Nr", "digest").agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") > 1).select(F.col("Nr").alias("invoice_line_item_id"), "copies")


def double_booked_appointments(src_appointments: DataFrame) -> DataFrame:
    """Sessions booked more than once: rows identical in every column but the id.

    One row per group of identical bookings (NULL equal to NULL), with the
    number of bookings, the lowest and highest id, and the session as staged.
    Grouping is a single aggregation, so a large group is combined map-side
    and its ids are never listed.
    """
    same = [c for c in src_appointments.columns if c != "Nr"]
    reported = ["REZ_Nr", "Datum", "MIT_Kurzname", "Ausgefallen", "Brutto"]
    digests = src_appointments.select("Nr", *reported, row_digest(same).alias("digest"))
    groups = digests.groupBy(*reported, "digest").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.min("Nr").alias("first_appointment_id"),
        F.max("Nr").alias("last_appointment_id"),
    )
    return groups.where(F.col("bookings") > 1).select(
        "first_appointment_id",
        "last_appointment_id",
        "bookings",
        F.col("REZ_Nr").alias("receipt_id"),
        serial_date_floor("Datum").alias("appointment_date"),
        F.col("MIT_Kurzname").alias("employee_short"),
        to_flag("Ausgefallen").alias("is_cancelled"),
        to_money("Brutto").alias("gross_value"),
    )


def late_appointment_edits(appointments: DataFrame, late_after_days: int = LATE_EDIT_DAYS) -> DataFrame:
    """Per session month, appointments last changed more than ``late_after_days`` after they took place."""
    dated = appointments.where(F.col("appointment_date").isNotNull())
    late = days_between("appointment_date", "updated_at") > F.lit(late_after_days)
    counted = dated.groupBy(period_start("appointment_date").alias("appointment_month")).agg(
        F.count(F.lit(1)).alias("appointments"), F.count(F.when(late, 1)).alias("late_edits")
    )
    return counted.withColumn("late_edit_share", safe_ratio(F.col("late_edits"), F.col("appointments")))


def unmapped_payer_codes(receipts: DataFrame) -> DataFrame:
    """Payer codes on prescriptions that map to no payer class (case variants, blanks, NULL)."""
    unknown = receipts.where(F.col("receipt_type").isNull() | ~F.col("receipt_type").isin(*PAYER_CLASSES))
    return unknown.groupBy("receipt_type").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.min("receipt_date").alias("first_receipt_date"),
        F.max("receipt_date").alias("last_receipt_date"),
    )


def employee_activity(employees: DataFrame, fact: DataFrame) -> DataFrame:
    """Per staff code: staff rows, active staff, and held appointments with their first and last date.

    Appointments are aggregated per code before the join, so the join sees
    one row per code on each side. Codes compare exactly; a code whose staff
    have all left but still has recent appointments points to a booking
    under the wrong code.
    """
    staff = employees.groupBy("employee_short").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count(F.when(~F.col("employee_dismissed") | F.col("employee_dismissed").isNull(), 1)).alias(
            "active_employees"
        ),
    )
    held = fact.where(~F.col("is_cancelled") & F.col("appointment_employee_short").isNotNull())
    activity = held.groupBy(F.col("appointment_employee_short").alias("employee_short")).agg(
        F.count(F.lit(1)).alias("held_appointments"),
        F.min("appointment_date").alias("first_appointment_date"),
        F.max("appointment_date").alias("last_appointment_date"),
    )
    joined = staff.join(activity, "employee_short", "left")
    return joined.select(
        "employee_short",
        "employees",
        "active_employees",
        F.coalesce(F.col("held_appointments"), F.lit(0)).alias("held_appointments"),
        "first_appointment_date",
        "last_appointment_date",
    )
