"""Publishing: full replacement, stale temporary folders, write-audit-publish."""

from __future__ import annotations

import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from clinicflow.plans import pipeline
from clinicflow.sources.store import database_name, read_table, replace_table, table_path

from compare import assert_same_rows


@pytest.fixture()
def root(scratch):
    return tempfile.mkdtemp(prefix="lake-", dir=scratch)


def test_readers_keep_their_version(spark, root):
    replace_table(spark.range(5), root, "raw", "t", register=False)
    opened = read_table(spark, root, "raw", "t")
    for rows in (6, 7):
        assert replace_table(spark.range(rows), root, "raw", "t", register=False).row_count == rows
    assert opened.count() == 5 and read_table(spark, root, "raw", "t").count() == 7


def test_a_run_that_stops_at_any_step_changes_nothing(spark, root):
    replace_table(spark.range(5), root, "raw", "t", register=False)
    home = table_path(root, "raw", "t")
    spark.range(1000).write.parquet(f"{home}/version-stopped")  # stopped before publishing
    assert read_table(spark, root, "raw", "t").count() == 5
    open(f"{home}/_published/000000000002", "w").close()  # stopped while publishing
    assert read_table(spark, root, "raw", "t").count() == 5
    replace_table(spark.range(7), root, "raw", "t", register=False)
    assert read_table(spark, root, "raw", "t").count() == 7


def test_writers_at_the_same_time_leave_a_complete_table(spark, root):
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda n: replace_table(spark.range(n), root, "raw", "t", register=False), (10, 20, 30, 40)))
    assert read_table(spark, root, "raw", "t").count() in (10, 20, 30, 40)


def test_reports_publish_while_the_serving_copies_are_replaced(spark, sf001, root):
    from clinicflow.plans import dashboard

    pipeline.export_serving(spark, sf001, root)
    with ThreadPoolExecutor(1) as pool:
        exports = [pool.submit(pipeline.export_serving, spark, sf001, root) for _ in range(3)]
        assert dashboard.publish_dashboard_reports(spark, sf001, root).count() == 12
        assert all(e.result().count() == 2 for e in exports)


def test_quality_report_is_stored(spark, sf001, root):
    returned = pipeline.quality_report(spark, sf001, root).collect()
    assert returned and sorted(read_table(spark, root, "staging", "quality_report").collect()) == sorted(returned)


def test_failed_write_keeps_previous_table(spark, root):
    replace_table(spark.range(3), root, "core", "t", register=False)
    failing = spark.range(10).select(F.raise_error(F.lit("boom")).cast("long").alias("id"))
    with pytest.raises(Exception):
        replace_table(failing, root, "core", "t", register=False)
    assert sorted(r.id for r in read_table(spark, root, "core", "t").collect()) == [0, 1, 2]


def test_empty_input_publishes_empty_table(spark, root):
    published = replace_table(spark.range(0), root, "raw", "empty", register=False)
    assert published.row_count == 0 and read_table(spark, root, "raw", "empty").count() == 0


def test_load_raw_layer_counts_rows(spark, sf001, root):
    got = {r.table_name: r.row_count for r in pipeline.load_raw_layer(spark, sf001, root).collect()}
    assert set(got) == set(pipeline.RAW_TABLES)
    assert got["raw_appointments"] == spark.read.parquet(f"{sf001}/src_appointments.parquet").count()
    assert got["raw_invoice_line_items"] == spark.read.parquet(f"{sf001}/src_invoice_lines.parquet").count()
    assert spark.table(f"{database_name(root, 'raw')}.raw_appointments").count() == got["raw_appointments"]


def test_refresh_marts_withholds_tables_with_failing_inputs(spark, odd, root):
    # the odd snapshot repeats invoice lines, so the accounting fact is withheld
    before = spark.range(2).withColumnRenamed("id", "old")
    replace_table(before, root, "core", "fct_accounting_documents", register=False)
    got = {r.table_name: (r.published, r.row_count) for r in pipeline.refresh_marts(spark, odd, root).collect()}
    assert got["fct_accounting_documents"] == (False, None)
    assert read_table(spark, root, "core", "fct_accounting_documents").columns == ["old"]
    assert got["fct_receipts_to_appointments"][0] is True
    report = read_table(spark, root, "staging", "quality_report")
    assert report.where("status = 'error'").select("table_name").distinct().collect()[0][0] == "stg_invoice_line_items"


def test_stored_fact_is_in_treatment_order(spark, sf001, root):
    stored = pipeline.build_receipts_to_appointments(spark, sf001, root).collect()
    keys = [(r.receipt_id, r.appointment_date is not None, r.appointment_date) for r in stored]
    assert keys == sorted(keys)


def test_hourly_refresh_twice_gives_the_same_tables(spark, sf001, root):
    first = sorted(tuple(r) for r in pipeline.hourly_refresh(spark, sf001, root).collect())
    second = sorted(tuple(r) for r in pipeline.hourly_refresh(spark, sf001, root).collect())
    assert first == second
    assert {r[1] for r in first} == set(pipeline.RAW_TABLES) | set(pipeline.CORE_TABLES)
    for name in pipeline.SERVING_TABLES:
        serving = [tuple(r) for r in read_table(spark, root, "serving", name).collect()]
        core = [tuple(r) for r in read_table(spark, root, "core", name).collect()]
        assert_same_rows(serving, core)


def test_duplicate_prescription_key_blocks_only_its_tables(spark, root):
    from clinicflow.sources.extract import EXTRACTS

    from builders import source_table, small_practice

    src = small_practice(spark)
    # made-up prescription rows for the test: prescription 1 appears twice
    receipts = src["src_receipts"].unionByName(src["src_receipts"].where("Nr = 1"))
    empty = {name: source_table(spark, name, []) for name in ("src_invoices", "src_invoice_lines", "src_employees")}
    sources = {"src_receipts": receipts, "src_appointments": src["src_appointments"], **empty}
    raw = {raw_name: EXTRACTS[raw_name](sources[src_name]) for raw_name, src_name in pipeline.RAW_SOURCES.items()}
    outcomes = {o.table_name: o for o in pipeline.refresh_marts_from(raw, root)}
    assert not outcomes["fct_receipts_to_appointments"].published
    assert not outcomes["dim_receipts"].published
    assert outcomes["fct_accounting_documents"].published
    assert outcomes["fct_accounting_documents"].row_count == 0


def test_dashboard_reports_match_the_reports_on_sources(spark, sf001, root):
    import datetime as dt
    import inspect

    from clinicflow.plans import dashboard, jobs

    as_of = dt.date(2026, 6, 15)
    got = {r.report_name: r.row_count for r in dashboard.publish_dashboard_reports(spark, sf001, root, as_of).collect()}
    assert len(got) == 12
    for name, rows in got.items():
        job = getattr(jobs, name)
        direct = job(spark, sf001, as_of) if "as_of" in inspect.signature(job).parameters else job(spark, sf001)
        published = read_table(spark, root, "reports", name)
        assert published.dtypes == direct.dtypes and published.count() == rows
        assert_same_rows(published.collect(), direct.collect())


def test_materialize_as_view_and_table(spark, root):
    from clinicflow.sources.store import materialize

    df = spark.range(4).selectExpr("id", "id * 2 AS twice")
    view = materialize(df, root, "staging", "doubled_view", kind="view")
    assert spark.table("doubled_view").count() == 4 and view.columns == ["id", "twice"]
    table = materialize(df, root, "core", "doubled", kind="table")
    assert sorted(r.twice for r in table.collect()) == [0, 2, 4, 6]
    assert spark.table(f"{database_name(root, 'core')}.doubled").count() == 4
    with pytest.raises(ValueError):
        materialize(df, root, "core", "doubled", kind="incremental")


def test_sql_names_keep_table_roots_apart(spark, scratch):
    for rows, folder in ((2, "north"), (3, "south")):
        replace_table(spark.range(rows), f"{scratch}/{folder}", "core", "t")
    assert spark.table("north_core.t").count() == 2 and spark.table("south_core.t").count() == 3


def test_changed_prescriptions_are_rebuilt(spark, sf001, root):
    import datetime as dt

    full = sorted(map(str, pipeline.build_receipts_to_appointments(spark, sf001, root).collect()))
    fact = read_table(spark, root, "core", "fct_receipts_to_appointments")
    since = dt.date(2026, 3, 1)
    changed = {r.receipt_id for r in pipeline.refresh_changed_receipts(spark, sf001, f"{root}/new", since).collect()}
    assert 0 < len(changed) < fact.select("receipt_id").distinct().count()
    # Made up for the test: every changed prescription is stale, every other one carries a mark that must stay.
    stale = fact.withColumn("insurance_name", F.lit("mark")).where(~F.col("receipt_id").isin(list(changed)) | (F.col("appointment_id") % 2 == 0))
    replace_table(stale, root, "core", "fct_receipts_to_appointments")
    for _ in range(2):  # a rerun leaves the same table
        rebuilt = pipeline.refresh_changed_receipts(spark, sf001, root, since).collect()
        assert sorted(map(str, rebuilt)) == sorted(str(r) for r in fact.collect() if r.receipt_id in changed)
        stored = read_table(spark, root, "core", "fct_receipts_to_appointments").collect()
        assert len(stored) == len(full)
        assert all((r.insurance_name == "mark") != (r.receipt_id in changed) for r in stored)
    everything = pipeline.refresh_changed_receipts(spark, sf001, root, dt.date(1801, 1, 1))
    assert sorted(map(str, everything.collect())) == full


def test_conform_schema_orders_and_casts(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from clinicflow.sources.tables import conform_schema

    df = spark.createDataFrame([("7", 1)], "b string, a int")
    schema = StructType([StructField("a", LongType()), StructField("b", StringType())])
    out = conform_schema(df, schema)
    assert out.schema.simpleString() == "struct<a:bigint,b:string>"
    assert out.collect()[0] == (1, "7")


def test_failed_extract_leaves_other_raw_tables_published(spark, sf001, root):
    from clinicflow.plans.practice import PracticeData

    data = PracticeData(spark, sf001)
    sources = {name: data.source(name) for name in pipeline.RAW_SOURCES.values()}
    pipeline.load_raw_layer_from(sources, root)
    before = read_table(spark, root, "raw", "raw_invoices").count()
    broken = dict(sources)
    broken["src_invoices"] = sources["src_invoices"].withColumn("Betrag", F.raise_error(F.lit("source read failed")))
    with pytest.raises(RuntimeError, match="raw_invoices"):
        pipeline.load_raw_layer_from(broken, root)
    assert read_table(spark, root, "raw", "raw_invoices").count() == before
    for name in pipeline.RAW_TABLES:
        assert read_table(spark, root, "raw", name).count() > 0
