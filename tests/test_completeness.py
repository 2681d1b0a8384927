"""Missing values counted during the write, against plain counts over the stored tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from clinicflow.plans import quality
from clinicflow.plans.completeness import publish_counted, publish_staged_tables
from clinicflow.plans.practice import PracticeData
from clinicflow.sources.store import read_table


@pytest.fixture()
def root(scratch):
    return tempfile.mkdtemp(prefix="lake-", dir=scratch)


def test_counts_equal_those_of_the_stored_tables(spark, odd, root):
    report = {(r.table_name, r.column_name): r for r in publish_staged_tables(spark, odd, root).collect()}
    staged = PracticeData(spark, odd).staged_tables()
    assert list(report) == [(name, column) for name, df in staged.items() for column in df.columns]
    for name, df in staged.items():
        stored = read_table(spark, root, "staging", name)
        assert stored.schema.simpleString() == df.schema.simpleString()
        plain = stored.agg(F.count(F.lit(1)).alias("n"), *[F.count(c).alias(c) for c in df.columns]).first()
        for column in df.columns:
            found = report[name, column]
            assert (found.row_count, found.missing) == (plain.n, plain.n - plain[column])
            assert found.missing_share == pytest.approx(found.missing / plain.n)
    assert any(r.missing for r in report.values())
    for check in quality.quality_report(staged).where("check_name = 'not_null'").collect():
        assert report[check.table_name, check.column_name].missing == check.failures


def test_sorted_rows_and_awkward_names_are_counted_once(spark, root):
    rows = spark.range(1000).selectExpr("id as `a.b`", "if(id % 4 = 0, null, id) as `missing_0`")
    found = publish_counted(rows.orderBy(F.desc("missing_0")), root, "staging", "t")
    assert (found.row_count, found.missing) == (1000, {"a.b": 0, "missing_0": 250})


@pytest.mark.parametrize("empty", ["no rows at all", "all rows filtered out"])
def test_empty_tables(spark, root, empty):
    rows = spark.createDataFrame([], "a int, b string") if empty == "no rows at all" else spark.range(5).where("id > 9")
    found = publish_counted(rows, root, "staging", "t")
    assert found.row_count == 0 and set(found.missing.values()) == {0}
    assert read_table(spark, root, "staging", "t").columns == rows.columns
