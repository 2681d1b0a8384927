"""The patient table against a plain-Python count over the source rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict

import pytest

from clinicflow.functions import SERIAL_EPOCH
from clinicflow.plans import pipeline
from clinicflow.plans.name_search import unmasked_patient_names
from clinicflow.sources.extract import extract_appointments, extract_invoices, extract_receipts

from builders import source_table


@pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
def test_dim_patients(spark, data_dir, scratch, snapshot):
    source_dir, root = f"{data_dir}/{snapshot}", tempfile.mkdtemp(prefix="lake-", dir=scratch)
    held = defaultdict(list)
    for a in spark.read.parquet(f"{source_dir}/src_appointments.parquet").collect():
        if a.Ausgefallen == 0:
            held[a.REZ_Nr].append(a)
    patients = defaultdict(list)
    for r in pipeline.extract_receipts(spark, source_dir, root).collect():
        patients[r.PAT_Name, r.PAT_Geburtsdatum].append(r)

    def day(serial):
        return SERIAL_EPOCH + dt.timedelta(days=serial)

    want = set()
    for patient, receipts in patients.items():
        treated = [a for r in receipts for a in held[r.Nr]]
        written = [day(r.Datum) for r in receipts if r.Datum is not None]
        dates = [day(a.Datum) for a in treated if a.Datum is not None and a.Datum >= 70000]
        values = [a.Brutto for a in treated if a.Brutto is not None]
        want.add((
            *patient, len(receipts), min(written, default=None), max(written, default=None),
            len(treated), len({a.MIT_Kurzname for a in treated} - {None, ""}),
            min(dates, default=None), max(dates, default=None), sum(values) if values else None,
        ))
    got = pipeline.build_dim_patients(spark, source_dir, root)
    assert dict(got.dtypes)["gross_value"] == "decimal(20,4)"
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_unmasked_names(spark):
    # Made-up names and notes.
    receipts = source_table(spark, "src_receipts", [
        {"Nr": 1, "PAT_Name": "Özdemir, Eva-Maria", "Diagnosetext": "Frau EVA MARIA  özdemir, Knie"},
        {"Nr": 2, "PAT_Name": "Solo", "Diagnosetext": "Solo ist ein Wort"},
        {"Nr": 3, "PAT_Name": None, "Diagnosetext": "Eva-Maria Özdemirs Knie"},
        {"Nr": 4, "PAT_Name": "Berg, Jan", "Diagnosetext": ""},
    ])
    appointments = source_table(spark, "src_appointments", [
        {"Nr": 7, "Text": "Jan Berg", "Begruendung": "Berg/Jan krank"},
        {"Nr": 8, "Text": None, "Begruendung": "Berg und Jan"},
    ])
    invoices = source_table(spark, "src_invoices", [
        {"Id": 5, "Name": "Jan Berg", "KAS_IK": None}, {"Id": 5, "Name": "Jan Berg", "KAS_IK": None}, {"Id": 6, "Name": "Jan Berg", "KAS_IK": " "},
    ])
    raw = {"raw_receipts": extract_receipts(receipts), "raw_appointments": extract_appointments(appointments), "raw_invoices": extract_invoices(invoices)}
    found = unmasked_patient_names(raw, receipts)
    assert sorted(map(tuple, found.collect())) == [
        ("raw_appointments", "Begruendung", 7), ("raw_invoices", "Name", 5), ("raw_receipts", "Diagnosetext", 1),
    ]
    assert unmasked_patient_names(raw, receipts.where("false")).count() == 0


def test_texts_are_not_sorted_to_find_names(spark, capsys):
    # Made-up name and insurer; with more names than can be broadcast, each text that names the insurer would be kept for the sort.
    receipts = source_table(spark, "src_receipts", [{"Nr": n, "PAT_Name": "Berg, Jan", "KAS_Name": "Kasse Nord"} for n in (1, 2)])
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        unmasked_patient_names({"raw_receipts": extract_receipts(receipts)}, receipts).explain()
    finally:
        spark.conf.set(threshold, before)
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
