"""Episodes, identities, active patients and shared billing figures against plain Python over the source rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clinicflow.functions import SERIAL_EPOCH
from clinicflow.plans import dashboard, pipeline
from clinicflow.plans.anonymity import anonymous_billing, reidentification_risk
from clinicflow.plans.patients import patient_identities, patients_between
from clinicflow.plans.practice import PracticeData
from clinicflow.sources.store import read_table

from builders import source_table
from compare import assert_same_rows


@pytest.fixture(params=["sf0.001", "odd"])
def source_dir(data_dir, request):
    return f"{data_dir}/{request.param}"


@pytest.fixture()
def root(scratch):
    return tempfile.mkdtemp(prefix="lake-", dir=scratch)


def pseudonym(value):
    return None if value is None else hashlib.sha512(str(value).encode()).hexdigest().upper()[:32]


def visits(spark, source_dir):
    """(patient, date, prescription, therapist, value) of every held, dated appointment of a known prescription."""
    patients = defaultdict(list)
    for r in spark.read.parquet(f"{source_dir}/src_receipts.parquet").collect():
        patients[r.Nr].append((pseudonym(r.PAT_Name), pseudonym(r.PAT_Geburtsdatum)))
    rows = spark.read.parquet(f"{source_dir}/src_appointments.parquet").where("Ausgefallen = 0 AND Datum >= 70000").collect()
    return [(p, SERIAL_EPOCH + dt.timedelta(days=a.Datum), a.REZ_Nr, a.MIT_Kurzname, a.Brutto) for a in rows for p in patients[a.REZ_Nr]]


def test_treatment_episodes(spark, source_dir, root):
    by_patient = defaultdict(list)
    for patient, *visit in visits(spark, source_dir):
        by_patient[patient].append(visit)
    want = []
    for patient, rows in by_patient.items():
        episodes = []
        for row in sorted(rows, key=lambda r: r[0]):
            pause = (row[0] - episodes[-1][1][-1][0]).days if episodes else None
            if pause is None or pause > 180:
                episodes.append((pause, []))
            episodes[-1][1].append(row)
        for number, (pause, held) in enumerate(episodes, 1):
            values = [v for *_, v in held if v is not None]
            therapists = {t for _, _, t, _ in held if t}
            want.append((*patient, number, held[0][0], held[-1][0], pause, len(held), len({r[1] for r in held}), len(therapists), sum(values) if values else None))
    found = pipeline.build_treatment_episodes(spark, source_dir, root)
    assert_same_rows([tuple(r) for r in found.collect()], want)


def test_active_patients(spark, source_dir, root):
    month_of = lambda day: day.year * 12 + day.month - 1
    rows = visits(spark, source_dir)
    months = range(min(month_of(r[1]) for r in rows), max(month_of(r[1]) for r in rows) + 1)
    exact = defaultdict(set)
    for patient, day, _, therapist, _ in rows:
        for month in range(month_of(day), min(month_of(day) + 12, months.stop)):
            end = dt.date(month // 12, month % 12 + 1, 1)
            exact[end, False, therapist].add(patient)
            exact[end, True, None].add(patient)
    found = {tuple(r)[:3]: r.patients for r in pipeline.active_patients_by_employee(spark, source_dir, root).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - len(v)) <= max(1, 0.05 * len(v)) for k, v in exact.items())
    sketches = read_table(spark, root, "core", "patient_sketches")
    some = {p for p, day, *_ in rows if dt.date(2023, 4, 1) <= day < dt.date(2024, 9, 1)}
    estimate = patients_between(sketches, dt.date(2023, 4, 1), dt.date(2024, 8, 31)).first()[0]
    assert abs(estimate - len(some)) <= max(1, 0.05 * len(some))


def test_patient_identities(spark, source_dir, root):
    rows = spark.read.parquet(f"{source_dir}/src_receipts.parquet").select("Nr", "PAT_Name", "PAT_Geburtsdatum", "PAT_Versichertennummer").collect()
    person, keys = {}, defaultdict(set)
    for nr, name, born, number in rows:
        identity = name, born, number
        person[identity] = min(nr, person.get(identity, nr))
        words, digits = re.findall(r"[^\W_]+", (name or "").lower()), re.sub(r"\s", "", number or "").lower()
        if born:
            keys["name", born, *words].update({identity} if words else ())
            keys["number", born, digits].update({identity} if digits else ())
    changed = True
    while changed:
        changed = False
        for members in keys.values():
            least = min((person[m] for m in members), default=None)
            for member in members:
                changed |= person[member] != least
                person[member] = least
    counts = Counter(tuple(r)[1:] for r in rows)
    want = [(*map(pseudonym, identity), counts[identity], first) for identity, first in person.items()]
    found = pipeline.link_patient_identities(spark, source_dir, root)
    assert_same_rows([tuple(r) for r in found.collect()], want)


def test_spellings_of_one_patient_are_linked(spark):
    """Made-up patients: 1 to 4 are one person over changed names and numbers; the others share too little."""
    people = [("Muster, Eva", 50000, "A 1"), ("MUSTER  Eva", 50000, "B2"), ("Beispiel, Eva", 50000, "b2 "), ("Beispiel-Eva", 50000, None),
              ("Muster, Eva", 50001, "A1"), ("Muster, Eva", 0, "A1"), ("Muster, Eva", None, "A1"), (" - ", 50000, " "), (None, 50000, "")]
    rows = [{"Nr": n, "PAT_Name": a, "PAT_Geburtsdatum": b, "PAT_Versichertennummer": c} for n, (a, b, c) in enumerate(people, 1)]
    found = patient_identities(source_table(spark, "src_receipts", rows)).collect()
    assert sorted(r.person_id for r in found) == [1, 1, 1, 1, 5, 6, 7, 8, 9]


@pytest.mark.parametrize("k", [1, 5, 12])
def test_shared_billing_figures(spark, source_dir, k):
    lines = PracticeData(spark, source_dir).staged("stg_invoice_line_items")
    left = {r.invoice_line_item_id: r for r in lines.collect()}
    cut = lambda d: None if d is None else d.split(".")[0]
    steps = [
        lambda y, i, d: (y, i, d),
        lambda y, i, d: (y, i, cut(d)),
        lambda y, i, d: (None if y is None else y - y % 10, i, cut(d)),
        lambda y, i, d: (None if y is None else y - y % 10, i, None if d is None else cut(d)[:1]),
        lambda y, i, d: (None if y is None else y - y % 10, None, None if d is None else cut(d)[:1]),
    ]
    want = []
    for step, coarse in enumerate(steps):
        groups = defaultdict(list)
        for r in left.values():
            groups[coarse(r.patient_year_of_birth, r.ik_number, r.diagnosis)].append(r)
        for combination, rows in groups.items():
            patients = len({(r.patient_name, r.patient_year_of_birth) for r in rows})
            if patients >= k:
                values = [r.total_gross for r in rows if r.total_gross is not None]
                want.append((step, *combination, patients, len(rows), sum(values) if values else None))
                for r in rows:
                    del left[r.invoice_line_item_id]
    figures, left_out = anonymous_billing(lines, k)
    assert_same_rows([tuple(r) for r in figures.collect()], want)
    assert left_out.first()[0] == len(left)
    risky = {tuple(r)[:3] for r in reidentification_risk(lines, k).collect()}
    assert risky <= {tuple(r)[:3] for r in reidentification_risk(lines, k + 3).collect()} and (k > 1 or not risky)


def test_monthly_reports_come_from_the_cube(spark, sf001, root):
    dashboard.publish_dashboard_reports(spark, sf001, root)
    fact = read_table(spark, root, "serving", "fct_receipts_to_appointments")
    plain = dashboard.dashboard_reports(fact, read_table(spark, root, "serving", "dim_receipts"))
    for name in ("monthly_appointments_by_employee", "monthly_gross_value_by_employee", "monthly_payer_mix"):
        stored = read_table(spark, root, "reports", name)
        assert stored.dtypes == plain[name].dtypes
        assert_same_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in plain[name].collect()])
    cube = read_table(spark, root, "reports", "monthly_practice_cube")
    assert len({r[0] for r in cube.groupBy("level").agg(F.sum("number_of_appointments")).select(F.col("sum(number_of_appointments)")).collect()}) == 1
