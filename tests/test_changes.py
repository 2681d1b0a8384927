"""Comparing versions of the raw layer, and refreshes that overlap."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from clinicflow.plans import pipeline
from clinicflow.plans.changes import apply_source_changes, row_changes
from clinicflow.plans.marts import fct_receipts_to_appointments
from clinicflow.plans.practice import PracticeData
from clinicflow.plans.staging import stg_appointments, stg_receipts
from clinicflow.sources.store import Overtaken, newest_version, read_table, replace_table, update_table

from compare import assert_same_rows


@pytest.fixture()
def root(scratch):
    return tempfile.mkdtemp(prefix="lake-", dir=scratch)


def test_every_kind_of_change(spark):
    columns = "Nr long, REZ_Nr long, a string, b string"
    old = spark.createDataFrame([(1, 1, "x", None), (2, 1, None, "x"), (3, 1, "x", "y"), (4, None, "x", "y"), (5, 2, None, None)], columns)
    new = spark.createDataFrame([(1, 1, "x", None), (2, 1, "x", None), (3, 2, "x", "z"), (4, None, "x", "y"), (6, 3, None, None)], columns)
    found = {tuple(r) for r in row_changes(old, new, "Nr", "REZ_Nr").collect()}
    assert found == {(2, "changed", 1, 1), (3, "moved", 1, 2), (5, "deleted", 2, None), (6, "inserted", None, 3)}
    back = {tuple(r) for r in row_changes(new, old, "Nr", "REZ_Nr").collect()}
    turned = {"inserted": "deleted", "deleted": "inserted"}
    assert back == {(i, turned.get(c, c), b, a) for i, c, a, b in found}


def test_the_fact_follows_deleted_and_moved_rows(spark, sf001, root):
    data = PracticeData(spark, sf001)
    old = {name: data.raw(name) for name in ("raw_appointments", "raw_receipts")}
    moved = F.when(F.col("Nr") % 7 == 1, F.col("REZ_Nr") + 1).otherwise(F.col("REZ_Nr"))
    new = {
        "raw_appointments": old["raw_appointments"].where("Nr % 7 != 0").withColumn("REZ_Nr", moved),
        "raw_receipts": old["raw_receipts"].where("Nr % 11 != 0"),
    }
    pipeline.publish_core_table({"stg_receipts": stg_receipts(old["raw_receipts"]), "stg_appointments": stg_appointments(old["raw_appointments"])}, "fct_receipts_to_appointments", root)
    want = fct_receipts_to_appointments(stg_receipts(new["raw_receipts"]), stg_appointments(new["raw_appointments"])).collect()
    for _ in range(2):  # a repeated run leaves the same table
        assert {r.change for r in apply_source_changes(old, new, root).collect()} == {"deleted", "moved"}
        assert_same_rows([tuple(r) for r in read_table(spark, root, "core", "fct_receipts_to_appointments").collect()], [tuple(r) for r in want])


def test_overlapping_updates_keep_both_runs_rows(spark, root):
    replace_table(spark.range(3), root, "core", "t")
    starts = []

    def add_ten(stored):
        starts.append(stored.count())
        if len(starts) == 1:  # another run publishes before this one does
            update_table(spark, root, "core", "t", lambda rows: rows.union(spark.range(20, 21)))
        return stored.union(spark.range(10, 11))

    update_table(spark, root, "core", "t", add_ten)
    assert starts == [3, 4]
    assert sorted(r.id for r in read_table(spark, root, "core", "t").collect()) == [0, 1, 2, 10, 20]
    number, _ = newest_version(spark, root, "core", "t")
    with pytest.raises(Overtaken):
        replace_table(spark.range(1), root, "core", "t", after=number - 1)
