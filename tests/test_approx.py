"""Approximate jobs against exact values computed by brute force in pandas."""

from __future__ import annotations

import math

import pandas as pd

from clinicflow.plans import jobs, reports
from clinicflow.plans.practice import PracticeData


def test_approx_distinct_patients_within_five_percent(spark, sf01):
    got = {r.appointment_month: r.patients for r in jobs.approx_distinct_patients_by_month(spark, sf01).collect()}
    data = PracticeData(spark, sf01)
    apps = data.staged("stg_appointments").toPandas()
    rec = data.raw("raw_receipts").select("Nr", "PAT_Name", "PAT_Geburtsdatum").toPandas()
    apps = apps[apps.is_cancelled.eq(False) & apps.appointment_date.notna()]
    merged = apps.merge(rec, left_on="receipt_id", right_on="Nr", how="inner")
    merged["month"] = merged.appointment_date.map(lambda d: d.replace(day=1))
    merged["patient"] = list(zip(merged.PAT_Name.fillna("<null>"), merged.PAT_Geburtsdatum.fillna("<null>")))
    truth = merged.groupby("month").patient.nunique().to_dict()
    assert set(got) == set(truth)
    for month, n in truth.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def test_interval_quantiles_within_rank_error(spark, odd):
    intervals = jobs.appointment_intervals(spark, odd)
    got = {r.appointment_employee_short: r for r in reports.approx_interval_quantiles_by_employee(intervals).collect()}
    pdf = intervals.where("days_since_previous IS NOT NULL").toPandas()
    pdf["emp"] = pdf.appointment_employee_short.fillna("<null>")
    for emp, group in pdf.groupby("emp"):
        values = sorted(group.days_since_previous)
        n = len(values)
        row = got[None if emp == "<null>" else emp]
        assert row.intervals == n
        for q, value in ((0.5, row.median_days), (0.9, row.p90_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (emp, value)
            nearest = min(abs(r - target) for r in ranks)
            assert nearest <= max(0.01 * n, 1), (emp, q, value, target)


def test_patient_counts_match_brute_force(spark, odd):
    got = {(r.employee_short, r.appointment_year): (r.patients, r.appointments)
           for r in jobs.patients_by_employee_year(spark, odd).collect()}
    data = PracticeData(spark, odd)
    apps = data.staged("stg_appointments").toPandas()
    rec = pd.read_parquet(f"{odd}/src_receipts.parquet")[["Nr", "PAT_Name", "PAT_Geburtsdatum"]]
    apps = apps[apps.is_cancelled.eq(False) & apps.appointment_date.notna()]
    merged = apps.merge(rec, left_on="receipt_id", right_on="Nr", how="inner")
    merged["year"] = merged.appointment_date.map(lambda d: d.year)
    merged["patient"] = list(zip(merged.PAT_Name.fillna("<null>"), merged.PAT_Geburtsdatum.astype("object").fillna("<null>")))
    merged["emp"] = merged.employee_short.fillna("<null>")
    truth = {
        (None if emp == "<null>" else emp, year): (g.patient.nunique(), len(g))
        for (emp, year), g in merged.groupby(["emp", "year"])
    }
    assert got == truth
