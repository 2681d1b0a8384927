"""Laws that tie jobs together, checked on the odd snapshot (nulls, repeats)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinicflow.plans import jobs, pipeline, reports
from clinicflow.plans.practice import PracticeData


def total(df, col):
    return df.agg(F.sum(col)).collect()[0][0] or 0


def test_staging_preserves_rows(spark, odd):
    data = PracticeData(spark, odd)
    for stg, src in [
        ("stg_appointments", "src_appointments"),
        ("stg_receipts", "src_receipts"),
        ("stg_invoices", "src_invoices"),
        ("stg_invoice_line_items", "src_invoice_lines"),
        ("stg_employees", "src_employees"),
    ]:
        assert data.staged(stg).count() == data.source(src).count()


def test_fact_keeps_every_prescription(spark, odd):
    fact = PracticeData(spark, odd).receipts_to_appointments
    receipts = PracticeData(spark, odd).staged("stg_receipts")
    assert fact.select("receipt_id").distinct().count() == receipts.select("receipt_id").distinct().count()
    lonely = jobs.receipts_without_appointments(spark, odd)
    assert fact.where("appointment_id IS NULL").count() == lonely.count()


def test_orphans_are_exactly_what_the_facts_drop(spark, odd):
    data = PracticeData(spark, odd)
    apps = data.staged("stg_appointments").count()
    kept = data.receipts_to_appointments.where("appointment_id IS NOT NULL").count()
    assert apps - kept == jobs.appointments_without_receipt(spark, odd).count()
    lines = data.staged("stg_invoice_line_items")
    orphans = jobs.invoice_lines_without_invoice(spark, odd)
    joined = data.accounting_documents.where("patient_name IS NOT NULL OR line_total_gross IS NOT NULL").count()
    assert orphans.count() > 0 and joined >= lines.count() - orphans.count()


def test_monthly_totals_agree(spark, odd):
    by_employee = total(jobs.monthly_appointments_by_employee(spark, odd), "number_of_appointments")
    payer_mix = jobs.monthly_payer_mix(spark, odd)
    assert total(payer_mix, "appointments") == by_employee
    shares = payer_mix.groupBy("appointment_month").agg(F.sum("share").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in shares)
    workload = jobs.employee_workload_share(spark, odd).groupBy("appointment_month").agg(F.sum("share").alias("s"))
    assert all(r.s == pytest.approx(1.0) for r in workload.collect())


def test_unbilled_value_sums_to_open_kpi(spark, odd):
    as_of = dt.date(2026, 6, 15)
    by_month = jobs.unbilled_value_by_employee_month(spark, odd).where(F.year("appointment_month") == 2026)
    kpi = jobs.kpi_open_gross_value(spark, odd, as_of).collect()[0][0]
    assert total(by_month, "open_gross_value") == kpi


def test_quality_failures_match_duplicate_listing(spark, odd):
    report = {(r.table_name, r.column_name): r.failures
              for r in pipeline.quality_report(spark, odd).where("check_name = 'unique'").collect()}
    dups = jobs.duplicate_key_values(spark, odd).groupBy("table_name", "column_name").count().collect()
    listed = {(r.table_name, r.column_name): r["count"] for r in dups}
    assert {k: v for k, v in report.items() if v} == listed
    statuses = {r.column_name: r.status for r in pipeline.quality_report(spark, odd).where("table_name = 'stg_invoices'").collect()}
    assert statuses["receipt_id"] in ("warn", "pass")


def test_implausible_dates_are_the_null_staged_dates(spark, odd):
    staged_null = PracticeData(spark, odd).staged("stg_appointments").where("appointment_date IS NULL").count()
    assert jobs.implausible_appointment_dates(spark, odd).count() == staged_null


def test_unbilled_receipts_are_the_same_from_the_fact(spark, odd):
    data = PracticeData(spark, odd)
    from_fact = reports.unbilled_receipts(data.receipts_to_appointments).collect()
    assert jobs.unbilled_receipts(spark, odd).collect() == from_fact and from_fact
