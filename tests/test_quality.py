"""Key checks: failure counts and grading."""

from __future__ import annotations

from clinicflow.plans.quality import Check, check_not_null, check_unique, quality_report


def test_unique_counts_values_and_not_null_counts_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k int")
    assert [(r.k, r.occurrences) for r in check_unique(df, "k").collect()] == [(1, 3)]
    assert check_not_null(df, "k").count() == 2
    report = {r.check_name: (r.failures, r.status) for r in quality_report(
        {"t": df}, [Check("t", "k", "unique"), Check("t", "k", "not_null")]).collect()}
    assert report == {"unique": (1, "error"), "not_null": (2, "error")}


def test_warning_check_never_becomes_an_error(spark):
    df = spark.range(5000).selectExpr("id % 2 AS k")
    report = quality_report({"t": df}, [Check("t", "k", "unique", severity="warn", error_after=1000)]).collect()
    assert [(r.failures, r.status) for r in report] == [(2, "warn")]
    many = spark.range(5000).selectExpr("id % 2500 AS k")
    report = quality_report({"t": many}, [Check("t", "k", "unique", severity="warn", error_after=1000)]).collect()
    assert [(r.failures, r.status) for r in report] == [(2500, "warn")]


def test_clean_column_passes(spark):
    df = spark.range(10).selectExpr("id AS k")
    report = quality_report({"t": df}, [Check("t", "k", "unique"), Check("t", "k", "not_null")]).collect()
    assert {r.status for r in report} == {"pass"}
