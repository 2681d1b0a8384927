"""Releases of tables that belong together."""

from __future__ import annotations

import tempfile

import pytest

from clinicflow.plans import release
from clinicflow.plans.practice import PracticeData
from clinicflow.sources.store import read_table, replace_table


@pytest.fixture()
def root(scratch):
    return tempfile.mkdtemp(prefix="lake-", dir=scratch)


def sizes(spark, root, back=0):
    return {name: table.count() for name, table in release.read_release(spark, root, back).items()}


def test_readers_switch_to_all_tables_at_once(spark, sf001, root, monkeypatch):
    first = release.publish_core_release(spark, sf001, root).collect()
    assert all(r.published for r in first) and len({r.held_appointments for r in first}) == 1 and first[0].held_appointments > 0
    before = sizes(spark, root)
    assert before == {f"{r.layer}.{r.table_name}": r.row_count for r in first}

    data = PracticeData(spark, sf001)
    receipts, appointments = data.staged("stg_receipts"), data.staged("stg_appointments")
    fewer = receipts.where("receipt_id % 2 = 0")
    with monkeypatch.context() as stopped:  # a run that stops before its release is recorded
        stopped.setattr(release, "add_record", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            release.publish_core_release_from(fewer, appointments, root)
    assert sizes(spark, root) == before
    assert read_table(spark, root, "core", "dim_receipts").count() == before["core.dim_receipts"]

    repeated = receipts.union(receipts.limit(1))  # fails an error check
    assert release.publish_core_release_from(repeated, appointments, root) is None
    assert sizes(spark, root) == before

    real = release.add_record

    def overtaken(*args, **kwargs):  # another run publishes its release first
        monkeypatch.setattr(release, "add_record", real)
        assert release.publish_core_release_from(fewer, appointments, root)
        return real(*args, **kwargs)

    monkeypatch.setattr(release, "add_record", overtaken)
    assert release.publish_core_release_from(receipts, appointments, root) is None
    assert sizes(spark, root) != before and sizes(spark, root, back=1) == before


def test_only_versions_that_nobody_needs_are_listed(spark, root):
    paths = [replace_table(spark.range(n), root, "core", "t", register=False).path for n in range(4)]
    spark.range(9).write.parquet(f"{root}/core/t/version-being-written")
    release.add_record(spark, f"{root}/_releases", f'{{"core.t": "{paths[1].removeprefix(root + "/")}"}}')
    assert release.superseded_versions(spark, root, "core", "t") == sorted([paths[0], paths[2]])
