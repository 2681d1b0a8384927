"""Runnable jobs: each takes a Spark session and the folder of a source
snapshot, and returns the job's result as a DataFrame.

These are the entry points a scheduler (or a notebook) calls. They compose
the layers (extract, stage, core, report) into one lazy plan; only the jobs
that publish tables run actions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions import as_of_date, serial_before, serial_on_or_after
from clinicflow.plans import anonymity, audits, billing, front_desk, name_search, patients, quality, reports
from clinicflow.plans.practice import PracticeData



def _appointments_from(spark: SparkSession, source_dir: str, start: F.Column | dt.date, end: F.Column | None = None):
    """Snapshot whose appointment scan skips rows dated before ``start`` (and from ``end`` on).

    Only for reports that keep nothing but held, dated appointments in that
    window: prescriptions without appointments drop out of those anyway.
    """
    predicate = serial_on_or_after("Datum", start)
    if end is not None:
        predicate = predicate & serial_before("Datum", end)
    return PracticeData(spark, source_dir, {"src_appointments": predicate})


# ---------------------------------------------------------------- staging


def stage_appointments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw appointments cleaned into the staged form."""
    return PracticeData(spark, source_dir).staged("stg_appointments")


def stage_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw staff rows cleaned into the staged form."""
    return PracticeData(spark, source_dir).staged("stg_employees")


def stage_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw prescriptions cleaned into the staged form."""
    return PracticeData(spark, source_dir).staged("stg_receipts")


def stage_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw invoices cleaned into the staged form, reminder dates shifted."""
    return PracticeData(spark, source_dir).staged("stg_invoices")


def stage_invoice_line_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw invoice lines cleaned into the staged form, with patient age."""
    return PracticeData(spark, source_dir).staged("stg_invoice_line_items")


# ---------------------------------------------------------------- quality


def duplicate_key_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every key value that breaks a uniqueness check, with its number of rows."""
    return quality.duplicate_key_values(PracticeData(spark, source_dir).staged_tables())


# ---------------------------------------------------------------- appointment reports


def treatment_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every prescription with its appointments, in treatment order."""
    return reports.treatment_history(PracticeData(spark, source_dir).receipts_to_appointments)


def kpi_appointments_to_date(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Held appointments two months back up to today's day of month, against the month before."""
    data = _appointments_from(spark, source_dir, reports.kpi_window_start(as_of))
    return reports.kpi_appointments_to_date(data.receipts_to_appointments, as_of)


def kpi_gross_value_to_date(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Gross value of held appointments two months back up to today's day of month, against the month before."""
    data = _appointments_from(spark, source_dir, reports.kpi_window_start(as_of))
    return reports.kpi_gross_value_to_date(data.receipts_to_appointments, as_of)


def kpi_open_gross_value(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Gross value of this year's appointments on prescriptions not yet invoiced."""
    year_start = F.trunc(as_of_date(as_of), "year")
    data = _appointments_from(spark, source_dir, year_start, F.add_months(year_start, 12))
    return reports.kpi_open_gross_value(data.receipts_to_appointments, as_of)


def kpi_new_receipts(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """New prescriptions from three months back onward and the value of their held appointments."""
    recent = serial_on_or_after("Datum", reports.kpi_window_start(as_of))
    data = PracticeData(spark, source_dir, {"src_receipts": recent})
    return reports.kpi_new_receipts(data.receipts_to_appointments, as_of)


def kpi_appointments_full_month(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Held appointments in the whole month two months back, against the month before."""
    data = _appointments_from(spark, source_dir, reports.kpi_window_start(as_of))
    return reports.kpi_appointments_full_month(data.receipts_to_appointments, as_of)


def monthly_appointments_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held appointments per month and employee."""
    return reports.monthly_appointments_by_employee(PracticeData(spark, source_dir).receipts_to_appointments)


def weekly_appointments_by_employee(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Held appointments per employee and ISO week since 1 January."""
    data = _appointments_from(spark, source_dir, F.trunc(as_of_date(as_of), "year"))
    return reports.weekly_appointments_by_employee(data.receipts_to_appointments, as_of)


def monthly_gross_value_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross value of held appointments per month and employee."""
    return reports.monthly_gross_value_by_employee(PracticeData(spark, source_dir).receipts_to_appointments)


def average_gross_value_by_employee(
    spark: SparkSession, source_dir: str, since: dt.date = reports.DEFAULT_AVERAGE_SINCE
) -> DataFrame:
    """Average gross value of a held appointment per employee since ``since``."""
    data = _appointments_from(spark, source_dir, since)
    return reports.average_gross_value_by_employee(data.receipts_to_appointments, since)


def monthly_payer_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held appointments per month and payer class, with shares of the month."""
    return reports.monthly_payer_mix(PracticeData(spark, source_dir).receipts_to_appointments)


def treatment_cadence_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pooled average days between an employee's appointments on one prescription."""
    return reports.treatment_cadence_by_employee(PracticeData(spark, source_dir).receipt_summary)


def unbilled_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prescriptions not yet invoiced, most complete first."""
    data = PracticeData(spark, source_dir)
    return reports.unbilled_receipts_from_staged(data.staged("stg_receipts"), data.staged("stg_appointments"))


def monthly_cancellations_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled appointments per month and employee."""
    return reports.monthly_cancellations_by_employee(PracticeData(spark, source_dir).receipts_to_appointments)


def cancellation_rate_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each employee's booked appointments that were cancelled."""
    return reports.cancellation_rate_by_employee(PracticeData(spark, source_dir).receipts_to_appointments)


def employee_workload_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee's share of a month's held appointments."""
    return reports.employee_workload_share(PracticeData(spark, source_dir).receipts_to_appointments)


def payer_mix_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held appointments per employee and payer class, with shares of the employee's total."""
    return reports.payer_mix_by_employee(PracticeData(spark, source_dir).receipts_to_appointments)


def rolling_three_month_appointments_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held appointments per employee over the month and the two before it."""
    return reports.rolling_three_month_appointments_by_employee(PracticeData(spark, source_dir).receipts_to_appointments)


def year_over_year_gross_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly gross value against the same month a year earlier."""
    return reports.year_over_year_gross_value(PracticeData(spark, source_dir).receipts_to_appointments)


def cumulative_gross_value_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date gross value by month."""
    return reports.cumulative_gross_value_by_year(PracticeData(spark, source_dir).receipts_to_appointments)


def house_call_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of a month's held appointments on house-call prescriptions."""
    return reports.house_call_share_by_month(PracticeData(spark, source_dir).receipts_to_appointments)


def unbilled_value_by_employee_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointments and value on prescriptions not yet invoiced, per month and employee."""
    return reports.unbilled_value_by_employee_month(PracticeData(spark, source_dir).receipts_to_appointments)


def appointment_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days between consecutive held appointments of a prescription."""
    return reports.appointment_intervals(PracticeData(spark, source_dir).receipts_to_appointments)


def approx_interval_quantiles_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile appointment gap per employee."""
    intervals = reports.appointment_intervals(PracticeData(spark, source_dir).receipts_to_appointments)
    return reports.approx_interval_quantiles_by_employee(intervals)


def treatment_start_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from a prescription's date to its first held appointment."""
    return reports.treatment_start_delay(PracticeData(spark, source_dir).receipts_to_appointments)


# ---------------------------------------------------------------- patients


def patients_by_employee_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct patients and held appointments per therapist and year."""
    data = PracticeData(spark, source_dir)
    return patients.patients_by_employee_year(data.raw("raw_receipts"), data.staged("stg_appointments"))


def approx_distinct_patients_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct patients treated per month."""
    data = PracticeData(spark, source_dir)
    return patients.approx_distinct_patients_by_month(data.raw("raw_receipts"), data.staged("stg_appointments"))


def patient_retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's new patients who are treated again in each later month."""
    data = PracticeData(spark, source_dir)
    return patients.patient_retention_by_cohort(data.raw("raw_receipts"), data.staged("stg_appointments"))


# ---------------------------------------------------------------- billing


def invoice_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each invoice's gross total against the sum of its lines."""
    data = PracticeData(spark, source_dir)
    return billing.invoice_line_reconciliation(data.staged("stg_invoices"), data.staged("stg_invoice_line_items"))


def cancellation_invoice_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reversal invoices paired with the invoices they reverse."""
    return billing.cancellation_invoice_pairs(PracticeData(spark, source_dir).staged("stg_invoices"))


def dunning_stage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices and gross per invoice month and highest reminder stage."""
    return billing.dunning_stage_summary(PracticeData(spark, source_dir).staged("stg_invoices"))


def open_receivables_aging(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Open invoice amounts by recipient type and days past due."""
    return billing.open_receivables_aging(PracticeData(spark, source_dir).staged("stg_invoices"), as_of)


def days_to_payment_by_recipient_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average days to payment per recipient type and invoice year."""
    return billing.days_to_payment_by_recipient_type(PracticeData(spark, source_dir).staged("stg_invoices"))


def deduction_rate_by_insurer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of invoiced gross each insurer deducted."""
    return billing.deduction_rate_by_insurer(PracticeData(spark, source_dir).staged("stg_invoices"))


def invoice_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per invoice month and recipient type, days to due date and payment, and reminders."""
    return billing.invoice_lifecycle(PracticeData(spark, source_dir).staged("stg_invoices"))


def billed_amount_per_receipt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed gross and net per prescription, flat fee once."""
    return billing.billed_amount_per_receipt(PracticeData(spark, source_dir).staged("stg_invoice_line_items"))


def revenue_by_insurer_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed gross and co-payments per insurer and prescription month."""
    return billing.revenue_by_insurer_month(PracticeData(spark, source_dir).staged("stg_invoice_line_items"))


def patient_age_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed lines and gross value per patient age band."""
    return billing.patient_age_bands(PracticeData(spark, source_dir).staged("stg_invoice_line_items"))


def monthly_new_receipts_by_payer(spark: SparkSession, source_dir: str) -> DataFrame:
    """New prescriptions per month and payer class."""
    return billing.monthly_new_receipts_by_payer(PracticeData(spark, source_dir).staged("stg_receipts"))


def receipt_billing_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value of the treatments given on each prescription against what valid invoices bill for it."""
    staged = PracticeData(spark, source_dir).staged_tables()
    return billing.receipt_billing_reconciliation(
        staged["stg_receipts"], staged["stg_appointments"], staged["stg_invoices"], staged["stg_invoice_line_items"]
    )


# ---------------------------------------------------------------- audits


def incomplete_invoiced_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoiced prescriptions with fewer recorded appointments than prescribed."""
    data = PracticeData(spark, source_dir)
    return audits.incomplete_invoiced_receipts(data.staged("stg_receipts"), data.staged("stg_appointments"))


def receipt_counter_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prescriptions whose stored counters disagree with the appointment rows."""
    data = PracticeData(spark, source_dir)
    return audits.receipt_counter_mismatch(data.staged("stg_receipts"), data.staged("stg_appointments"))


def appointments_without_receipt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointments that belong to no known prescription."""
    data = PracticeData(spark, source_dir)
    return audits.appointments_without_receipt(data.staged("stg_appointments"), data.staged("stg_receipts"))


def receipts_without_appointments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prescriptions with no appointment row."""
    data = PracticeData(spark, source_dir)
    return audits.receipts_without_appointments(data.staged("stg_receipts"), data.staged("stg_appointments"))


def invoice_lines_without_invoice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice lines whose invoice number matches no invoice."""
    data = PracticeData(spark, source_dir)
    return audits.invoice_lines_without_invoice(data.staged("stg_invoice_line_items"), data.staged("stg_invoices"))


def implausible_appointment_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointments whose raw date is missing or before the plausibility floor."""
    return audits.implausible_appointment_dates(PracticeData(spark, source_dir).source("src_appointments"))


def unknown_employee_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee codes in use that match no staff code."""
    data = PracticeData(spark, source_dir)
    return audits.unknown_employee_codes(
        data.staged("stg_appointments"), data.staged("stg_receipts"), data.staged("stg_employees")
    )


def repeated_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice lines exported more than once as identical rows."""
    return audits.repeated_invoice_lines(PracticeData(spark, source_dir).source("src_invoice_lines"))


def double_booked_appointments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions booked more than once (identical rows but for the id)."""
    return audits.double_booked_appointments(PracticeData(spark, source_dir).source("src_appointments"))


def late_appointment_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, appointments changed more than 30 days after they took place."""
    return audits.late_appointment_edits(PracticeData(spark, source_dir).staged("stg_appointments"))


def unmapped_payer_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prescription payer codes that map to no payer class."""
    return audits.unmapped_payer_codes(PracticeData(spark, source_dir).staged("stg_receipts"))


def employee_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staff code, held appointments and their date range beside active and dismissed staff."""
    data = PracticeData(spark, source_dir)
    return audits.employee_activity(data.staged("stg_employees"), data.receipts_to_appointments)


# ---------------------------------------------------------------- front desk


def co_payment_follow_up(spark: SparkSession, source_dir: str, as_of: dt.date = front_desk.CO_PAYMENT_DATE) -> DataFrame:
    """Prescriptions whose patient co-payment is still open, most reminded and oldest first."""
    data = PracticeData(spark, source_dir)
    return front_desk.co_payment_follow_up(data.staged("stg_receipts"), data.source("src_co_payment_states"), as_of)


def cancellation_reasons_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why appointments are cancelled and what value is lost, per month."""
    return front_desk.cancellation_reasons_by_month(PracticeData(spark, source_dir).staged("stg_appointments"))


# ---------------------------------------------------------------- privacy


def unmasked_patient_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw-layer texts in which a patient's name can still be read."""
    data = PracticeData(spark, source_dir)
    raw = {name: data.raw(name) for name in name_search.SEARCHED_TABLES}
    return name_search.unmasked_patient_names(raw, data.source("src_receipts"), data.source("src_invoice_lines"))


def pseudonyms_compatible_with_existing_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crosswalk from this library's pseudonyms to the legacy extract's, per personal column."""
    from clinicflow.plans.pseudonyms import pseudonym_crosswalk

    data = PracticeData(spark, source_dir)
    tables = {name: data.source(name) for name in ("src_appointments", "src_receipts", "src_invoices", "src_invoice_lines")}
    return pseudonym_crosswalk(tables)


def reidentification_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combinations of birth year, insurer and diagnosis that fewer than five patients share."""
    return anonymity.reidentification_risk(PracticeData(spark, source_dir).staged("stg_invoice_line_items"))
