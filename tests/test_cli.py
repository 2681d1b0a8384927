"""The command-line entry point runs a job and writes its rows."""

from __future__ import annotations

import tempfile

from clinicflow import cli


def test_cli_writes_report(spark, sf001, scratch):
    out = tempfile.mkdtemp(prefix="cli-", dir=scratch) + "/payer_mix"
    cli.main(["monthly_payer_mix", sf001, "--output", out])
    assert spark.read.parquet(out).columns == ["appointment_month", "receipt_type", "appointments", "share"]


def test_cli_passes_report_date(spark, sf001, scratch):
    out = tempfile.mkdtemp(prefix="cli-", dir=scratch) + "/kpi"
    cli.main(["kpi_appointments_to_date", sf001, "--as-of", "2026-06-15", "--output", out])
    assert spark.read.parquet(out).count() == 1
