"""Every job with a reference formulation returns exactly its rows and columns."""

from __future__ import annotations

import pytest

from clinicflow.plans import jobs, pipeline
from clinicflow.plans.reference_sql import reference_sql, reference_sql_names

from compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_job_matches_reference(spark, data_dir, name, snapshot):
    source_dir = f"{data_dir}/{snapshot}"
    job = getattr(jobs, name, None) or getattr(pipeline, name)
    df = job(spark, source_dir)
    ref_cols, ref_rows = duckdb_rows(source_dir, reference_sql(name))
    assert df.columns == ref_cols
    assert_same_rows([tuple(r) for r in df.collect()], ref_rows)
