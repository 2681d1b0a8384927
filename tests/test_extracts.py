"""Extracts against a brute-force masking in plain Python, row for row."""

from __future__ import annotations

import datetime as dt
import hashlib

import pandas as pd
import pytest

from clinicflow.sources.extract import (
    EMPLOYEE_SECRET_COLUMNS,
    extract_appointments,
    extract_employees,
    extract_invoice_line_items,
    extract_invoices,
    extract_receipts,
)
from clinicflow.sources.schemas import RAW_SCHEMAS
from clinicflow.sources.tables import read_source

from compare import assert_same_rows


def h(value):
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return None
    return hashlib.sha512(str(value).encode("utf-8")).hexdigest().upper()[:32]


def year_of(serial):
    if serial is None or pd.isna(serial):
        return None
    return (dt.date(1801, 1, 1) + dt.timedelta(days=int(serial))).year


def source_rows(path):
    df = pd.read_parquet(path)
    return [{k: (None if pd.isna(v) else v) for k, v in row.items()} for row in df.to_dict("records")]


def expected(rows, raw_name, replace):
    names = RAW_SCHEMAS[raw_name].names
    out = []
    for row in rows:
        masked = dict(row)
        masked.update({k: fn(row) for k, fn in replace.items()})
        out.append(tuple(masked[n] for n in names))
    return out


CASES = {
    "raw_appointments": ("src_appointments", extract_appointments, {"Text": lambda r: h(r["Text"])}),
    "raw_employees": ("src_employees", extract_employees, {}),
    "raw_receipts": (
        "src_receipts",
        extract_receipts,
        {
            "PAT_Name": lambda r: h(r["PAT_Name"]),
            "PAT_Geburtsdatum": lambda r: h(None if r["PAT_Geburtsdatum"] is None else int(r["PAT_Geburtsdatum"])),
            "PAT_Versichertennummer": lambda r: h(r["PAT_Versichertennummer"]),
            "ARZ_Name": lambda r: h(r["ARZ_Name"]),
        },
    ),
    "raw_invoices": (
        "src_invoices",
        extract_invoices,
        {"Name": lambda r: h(r["Name"]) if r["KAS_IK"] is not None and r["KAS_IK"].rstrip(" ") == "" else r["Name"]},
    ),
    "raw_invoice_line_items": (
        "src_invoice_lines",
        extract_invoice_line_items,
        {"PAT_Name": lambda r: h(r["PAT_Name"]), "PAT_Geburtsjahr": lambda r: year_of(r["PAT_Geburtsdatum"])},
    ),
}


@pytest.mark.parametrize("raw_name", sorted(CASES))
@pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
def test_extract_matches_brute_force(spark, data_dir, raw_name, snapshot):
    src_name, extract, replace = CASES[raw_name]
    source_dir = f"{data_dir}/{snapshot}"
    got = extract(read_source(spark, source_dir, src_name))
    assert got.schema == RAW_SCHEMAS[raw_name]
    want = expected(source_rows(f"{source_dir}/{src_name}.parquet"), raw_name, replace)
    assert_same_rows([tuple(r) for r in got.collect()], want)


def test_employee_extract_has_no_secret_columns(spark, sf001):
    got = extract_employees(read_source(spark, sf001, "src_employees"))
    assert not set(EMPLOYEE_SECRET_COLUMNS) & set(got.columns)


def test_masking_is_pruned_from_reports_that_do_not_need_it(spark, sf001, capsys):
    from clinicflow.plans import jobs

    jobs.monthly_appointments_by_employee(spark, sf001).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "sha2" not in plan
    assert "Text" not in plan
