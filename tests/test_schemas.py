"""Every report job returns exactly the columns and types that ``job_schemas.txt`` declares."""

from __future__ import annotations

import inspect
from pathlib import Path

from clinicflow.plans import jobs

DECLARED = dict(line.split(": ", 1) for line in (Path(__file__).parent / "job_schemas.txt").read_text().splitlines())


def test_jobs_return_the_declared_columns(spark, sf001):
    public = {n: f for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and not n.startswith("_")}
    found = {n: ", ".join(f"{column} {kind}" for column, kind in job(spark, sf001).dtypes) for n, job in public.items()}
    assert found == DECLARED
