"""Every column of the invoice tables against values worked out by hand.

No two columns of a type hold the same value in these rows, which are made up
for the test, so columns that are swapped show.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from builders import d2024, money, serial, source_table

from clinicflow.plans.marts import fct_accounting_documents
from clinicflow.plans.staging import stg_invoice_line_items, stg_invoices
from clinicflow.sources.extract import extract_invoice_line_items, extract_invoices

INVOICE = {
    "Id": 501, "Nr": 9, "Nummer": "R1", "StornoNummer": "R0", "Nachberechnung": 1, "REZ_Nr": 601, "SEN_Nr": 701, "Art": "P",
    "Datum": d2024(1, 1), "Von": d2024(1, 2), "Bis": d2024(1, 3), "Faelligkeitsdatum": d2024(1, 4),
    "Mahndatum_1": d2024(1, 5), "Mahndatum_2": d2024(1, 6), "Mahndatum_3": d2024(1, 7), "Eingangsdatum": d2024(1, 8),
    "ChangeDate": d2024(1, 9), "ChangeTime": 77, "EMP_Nr": 801, "KAS_IK": "109", "Name": "Kasse Nord", "Land": "D",
    "PLZ": "20095", "Ort": "Hamburg", "Zustand": "offen", "Versendet": 0, "Betrag": money(11.5), "MwSt": money(12),
    "Teilzahlung": money(13), "Kuerzung": money(14), "Rezepte": 3,
}
STAGED_INVOICE = {
    "invoice_id": 501, "invoice_number": "R1", "cancellation_invoice_number": "R0", "subsequent_billing": True,
    "receipt_id": 601, "delivery_id": 701, "invoice_date": dt.date(2024, 1, 1), "invoice_valid_from": dt.date(2024, 1, 2),
    "invoice_valid_to": dt.date(2024, 1, 3), "due_date": dt.date(2024, 1, 4), "first_dunning_date": dt.date(2024, 1, 5),
    "second_dunning_date": dt.date(2024, 1, 6), "third_dunning_date": dt.date(2024, 1, 7),
    "receipt_date": dt.date(2024, 1, 8), "updated_at_date": dt.date(2024, 1, 9), "recipient_id": 801,
    "invoice_recipient_type": "P", "ik_number": "109", "recipient_name": "Kasse Nord", "recipient_country_code": "DE",
    "recipient_postal_code": "20095", "recipient_city": "Hamburg", "invoice_status": "offen", "sent": False,
    "total_gross": Decimal("11.5"), "total_vat": Decimal(12), "partial_payment": Decimal(13), "deduction": Decimal(14),
}
LINE = {
    "Nr": 901, "RZE_Nr": 2, "Euro": 1, "PAT_Name": "Muster, Eva", "PAT_Geburtsdatum": serial(dt.date(1980, 12, 31)),
    "PAT_Versichertennummer": "V1", "PAT_Status": "1000", "REZ_Nr": 602, "LEI_Nummer": "X01", "Von": d2024(2, 1),
    "Bis": d2024(2, 2), "Faktor": money(1.5), "Anzahl": 6, "Brutto": money(21), "Zuzahlung": money(22), "Netto": money(23),
    "Eigenanteil": money(24), "Text": "Sprachtherapie", "REC_Nummer": "R1", "Abrechnungscode": "26", "REZ_Datum": d2024(2, 3),
    "KAS_IK": "110", "KAS_Name": "Kasse West", "TAR_Name": "Tarif A", "DIA_Diagnose": "F80.1", "Arbeitsunfall": 1,
    "Pauschale": money(25), "MwSt": money(26), "MwStSatz": money(27), "Einzelpreis": money(28),
}
EVA = hashlib.sha512(b"Muster, Eva").hexdigest().upper()[:32]
STAGED_LINE = {
    "invoice_line_item_id": 901, "invoice_number": "R1", "receipt_id": 602, "patient_name": EVA, "patient_year_of_birth": 1980,
    "patient_age": 44, "patient_status": "1000", "receipt_from": dt.date(2024, 2, 1), "receipt_to": dt.date(2024, 2, 2),
    "text": "Sprachtherapie", "billing_code": "26", "invoice_date": dt.date(2024, 2, 3), "ik_number": "110",
    "insurance_name": "Kasse West", "tariff_name": "Tarif A", "diagnosis": "F80.1", "work_accident": True,
    "Faktor": Decimal("1.5"), "number_of_line_items": 6, "total_gross": Decimal(21), "supplement": Decimal(22),
    "total_net": Decimal(23), "own_share": Decimal(24), "flat_rate": Decimal(25),
}


def staged_invoices(spark, *changes):
    return stg_invoices(extract_invoices(source_table(spark, "src_invoices", [INVOICE | change for change in changes])))


def staged_lines(spark, *changes):
    return stg_invoice_line_items(extract_invoice_line_items(source_table(spark, "src_invoice_lines", [LINE | change for change in changes])))


def test_every_invoice_column(spark):
    assert [r.asDict() for r in staged_invoices(spark, {}).collect()] == [STAGED_INVOICE]


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        (dict.fromkeys(INVOICE) | {"Id": 1}, dict.fromkeys(STAGED_INVOICE) | {"invoice_id": 1, "sent": False, "recipient_country_code": "unknown"}),
        ({"Nummer": "", "StornoNummer": "", "Land": "d"}, {"invoice_number": "", "cancellation_invoice_number": None, "recipient_country_code": "unknown"}),
        ({"Eingangsdatum": 0, "ChangeDate": 0, "Teilzahlung": money(0)}, {"receipt_date": None, "updated_at_date": None, "partial_payment": None}),
        (
            {"Mahndatum_1": 0, "Mahndatum_3": d2024(1, 6)},
            {"first_dunning_date": dt.date(2024, 1, 6), "second_dunning_date": None, "third_dunning_date": dt.date(2024, 1, 6)},
        ),
        ({"Mahndatum_2": 0}, {"second_dunning_date": dt.date(2024, 1, 7), "third_dunning_date": None}),
        ({"KAS_IK": "", "Name": "Muster, Eva"}, {"ik_number": None, "recipient_name": EVA}),
        ({"KAS_IK": " ", "Name": "Muster, Eva"}, {"ik_number": " ", "recipient_name": EVA}),
    ],
)
def test_missing_invoice_values(spark, change, expected):
    assert staged_invoices(spark, change).first().asDict() == STAGED_INVOICE | expected


def test_every_line_column(spark):
    blank = {"REC_Nummer": "", "PAT_Status": "", "Abrechnungscode": "", "KAS_IK": "", "KAS_Name": "", "DIA_Diagnose": "", "Arbeitsunfall": 0}
    nothing = dict.fromkeys(["patient_status", "billing_code", "ik_number", "insurance_name", "diagnosis"])
    found = [r.asDict() for r in staged_lines(spark, {}, blank, dict.fromkeys(LINE)).collect()]
    assert found == [STAGED_LINE, STAGED_LINE | nothing | {"invoice_number": "", "work_accident": False}, dict.fromkeys(STAGED_LINE)]


def test_every_column_of_accounting_documents(spark):
    invoices = staged_invoices(spark, {}, {"Id": 502, "Nummer": "", "StornoNummer": ""}, {"Id": 503, "Nummer": None})
    lines = staged_lines(spark, {}, {"Nr": 902, "REC_Nummer": ""}, {"Nr": 903, "REC_Nummer": "", "REZ_Nr": 603}, {"Nr": 904, "REC_Nummer": None})
    of_invoice = [
        "invoice_id", "invoice_number", "cancellation_invoice_number", "invoice_date", "due_date", "first_dunning_date",
        "second_dunning_date", "third_dunning_date", "invoice_recipient_type", "recipient_name", "invoice_status", "total_gross",
        "partial_payment", "deduction",
    ]
    of_line = [
        "receipt_id", "patient_name", "patient_year_of_birth", "patient_age", "insurance_name", "supplement", "total_net",
        "own_share", "flat_rate",
    ]
    billed = {c: STAGED_INVOICE[c] for c in of_invoice} | {"is_cancellation": True}
    billed |= {c: STAGED_LINE[c] for c in of_line} | {"line_total_gross": STAGED_LINE["total_gross"]}
    draft = billed | {"invoice_id": 502, "invoice_number": "", "cancellation_invoice_number": None, "is_cancellation": False}
    unnumbered = billed | dict.fromkeys([*of_line, "line_total_gross"]) | {"invoice_id": 503, "invoice_number": None}
    found = [r.asDict() for r in fct_accounting_documents(invoices, lines, ordered=True).collect()]
    assert found == [unnumbered, draft | {"receipt_id": 603}, draft, billed]
