"""Jobs that publish tables, on a cluster whose machines all mount the warehouse folder."""

from __future__ import annotations

import pytest

from clinicflow.plans import completeness, dashboard, pipeline, release

JOBS = [
    pipeline.active_patients_by_employee,
    pipeline.build_dim_patients,
    pipeline.build_accounting_documents,
    pipeline.build_receipts_to_appointments,
    pipeline.build_dim_receipts,
    pipeline.export_serving,
    pipeline.build_treatment_episodes,
    pipeline.extract_employees,
    pipeline.extract_invoice_line_items,
    pipeline.extract_appointments,
    pipeline.extract_invoices,
    pipeline.extract_receipts,
    pipeline.hourly_refresh,
    pipeline.load_raw_layer,
    pipeline.link_patient_identities,
    pipeline.monthly_practice_cube,
    dashboard.publish_dashboard_reports,
    release.publish_core_release,
    completeness.publish_staged_tables,
    pipeline.quality_report,
    pipeline.refresh_changed_receipts,
    pipeline.share_anonymous_billing,
    pipeline.refresh_marts,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_publishes_to_a_mounted_folder(spark, sf001, monkeypatch, job):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    assert job(spark, sf001).count() > 0
