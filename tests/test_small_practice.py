"""Core tables and dashboard reports on a hand-checked small practice."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from clinicflow.plans import marts, reports
from clinicflow.plans.staging import stg_appointments, stg_receipts
from clinicflow.sources.extract import extract_appointments, extract_receipts

from builders import small_practice

AS_OF = dt.date(2024, 6, 15)
MARCH, APRIL = dt.date(2024, 3, 1), dt.date(2024, 4, 1)


@pytest.fixture(scope="module")
def fact(spark):
    src = small_practice(spark)
    receipts = stg_receipts(extract_receipts(src["src_receipts"]))
    appointments = stg_appointments(extract_appointments(src["src_appointments"]))
    return marts.fct_receipts_to_appointments(receipts, appointments).cache()


@pytest.fixture(scope="module")
def dim(fact):
    return marts.dim_receipts(fact).cache()


def _key(t):
    return tuple((v is None, str(v)) for v in t)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def same(got, expected):
    return got == sorted(expected, key=_key)


def test_fact_keeps_every_prescription_and_drops_orphans(fact):
    got = fact.collect()
    assert len(got) == 9
    assert 99 not in {r.appointment_id for r in got}
    lonely = [r for r in got if r.receipt_id == 3]
    assert len(lonely) == 1 and lonely[0].appointment_id is None and lonely[0].is_cancelled is None
    assert {r.receipt_id for r in got if r.is_receipt_incomplete} == {1}
    assert all(r.is_receipt_incomplete is not None for r in got)
    blank = [r for r in got if r.appointment_id == 22][0]
    assert blank.appointment_employee_short is None


def test_dim_receipts(dim):
    assert rows(dim, "receipt_id", "appointment_employee_short", "appointment_count",
                "days_between_first_and_last_appointment", "average_days_between_appointments") == [
        (1, "AB", 3, 29, Decimal("9.6667")),
        (2, "CD", 2, 10, Decimal("5.0000")),
        (4, "CD", 0, None, None),
    ]


def test_kpis(fact):
    q1 = reports.kpi_appointments_to_date(fact, AS_OF).collect()[0]
    assert (q1[0], q1[1]) == (2, pytest.approx(1.0))
    q2 = reports.kpi_gross_value_to_date(fact, AS_OF).collect()[0]
    assert (q2[0], q2[1]) == (Decimal("110.0000"), pytest.approx(1.75))
    assert reports.kpi_open_gross_value(fact, AS_OF).collect()[0][0] == Decimal("150.0000")
    q4 = reports.kpi_new_receipts(fact, AS_OF).collect()[0]
    assert (q4[0], q4[1]) == (2, Decimal("250.0000"))
    q5 = reports.kpi_appointments_full_month(fact, AS_OF).collect()[0]
    assert (q5[0], q5[1]) == (3, pytest.approx(0.5))


def test_kpis_with_no_rows(fact):
    got = reports.kpi_appointments_to_date(fact, dt.date(1990, 1, 1)).collect()[0]
    assert (got[0], got[1]) == (0, None)
    assert reports.kpi_gross_value_to_date(fact, dt.date(1990, 1, 1)).collect()[0][0] is None


def test_monthly_reports(fact):
    assert same(rows(reports.monthly_appointments_by_employee(fact), "appointment_month", "appointment_employee_short",
                     "number_of_appointments"), [(APRIL, "AB", 1), (APRIL, "CD", 2), (MARCH, "AB", 2), (None, "CD", 1)])
    assert same(rows(reports.monthly_gross_value_by_employee(fact), "appointment_month", "appointment_employee_short",
                     "appointment_gross_value"), [
        (APRIL, "AB", Decimal("50.0000")), (APRIL, "CD", Decimal("120.0000")),
        (MARCH, "AB", Decimal("80.0000")), (None, "CD", Decimal("10.0000")),
    ])


def test_weekly_and_average(fact):
    assert rows(reports.weekly_appointments_by_employee(fact, AS_OF), "appointment_employee_short", "iso_week",
                "number_of_appointments_per_week") == [("AB", 10, 1), ("AB", 12, 1), ("AB", 14, 1), ("CD", 15, 1), ("CD", 16, 1)]
    avg = dict(rows(reports.average_gross_value_by_employee(fact), "appointment_employee_short",
                    "average_appointment_gross_value"))
    assert avg == {"AB": pytest.approx(130 / 3), "CD": pytest.approx(60.0)}


def test_payer_mix(fact):
    got = {g[:3]: g[3] for g in rows(reports.monthly_payer_mix(fact), "appointment_month", "receipt_type", "appointments", "share")}
    assert got == {
        (APRIL, "GKV", 1): pytest.approx(1 / 3),
        (APRIL, "PKV", 2): pytest.approx(2 / 3),
        (MARCH, "GKV", 2): pytest.approx(1.0),
        (None, "unknown", 1): pytest.approx(1.0),
    }


def test_treatment_cadence(dim):
    got = dict(rows(reports.treatment_cadence_by_employee(dim), "appointment_employee_short",
                    "average_days_between_appointments"))
    assert got == {"AB": Decimal("14.5000"), "CD": None}


def test_unbilled_receipts_order(fact):
    got = [tuple(r) for r in reports.unbilled_receipts(fact).collect()]
    assert got == [
        (2, "CD", dt.date(2024, 4, 25), 4, 3),
        (3, "AB", None, 6, 0),
        (4, "CD", None, 0, 1),
    ]


def test_treatment_history_order(fact):
    got = [(r.receipt_id, r.appointment_id) for r in reports.treatment_history(fact).collect()]
    assert got == [(1, 10), (1, 11), (1, 12), (1, 13), (2, 20), (2, 21), (2, 22), (3, None), (4, 40)]


def test_accounting_documents_order_and_reversal(spark):
    from clinicflow.plans.staging import stg_invoice_line_items, stg_invoices
    from clinicflow.sources.extract import extract_invoice_line_items, extract_invoices

    from builders import money, source_table

    invoices = source_table(spark, "src_invoices", [
        {"Id": 1, "Nummer": "R1", "StornoNummer": "", "Betrag": money(130), "KAS_IK": "IK1", "Name": "Kasse"},
        {"Id": 2, "Nummer": "R2", "StornoNummer": "R1", "Betrag": money(-130), "KAS_IK": "IK1", "Name": "Kasse"},
    ])
    lines = source_table(spark, "src_invoice_lines", [
        {"Nr": 100, "REC_Nummer": "R1", "Brutto": money(80), "REZ_Nr": 5},
        {"Nr": 101, "REC_Nummer": "R1", "Brutto": money(50), "REZ_Nr": 5},
        {"Nr": 102, "REC_Nummer": "R9", "Brutto": money(10), "REZ_Nr": 6},
    ])
    fact = marts.fct_accounting_documents(
        stg_invoices(extract_invoices(invoices)), stg_invoice_line_items(extract_invoice_line_items(lines)), ordered=True
    )
    got = [(r.invoice_id, r.is_cancellation, r.total_gross, r.line_total_gross) for r in fact.collect()]
    assert got == [
        (2, True, Decimal("-130.0000"), None),
        (1, False, Decimal("130.0000"), Decimal("50.0000")),
        (1, False, Decimal("130.0000"), Decimal("80.0000")),
    ]
