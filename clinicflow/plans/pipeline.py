"""Publishing jobs: extract to the raw layer, build and audit the core layer,
export serving copies, and the hourly end-to-end refresh.

Every table is published as a new version (``clinicflow.sources.store``), so
running readers keep theirs and a stopped run changes nothing.

Tables go under a table root. By default that is a folder inside the
session's warehouse directory named after the source snapshot, so two
snapshots never overwrite each other's tables; pass ``root`` to choose.
Sources are Parquet snapshots in ``source_dir``; a live database can be read
with :func:`clinicflow.sources.tables.read_snapshot` and handed to the
``*_from`` functions instead.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.plans import quality
from clinicflow.plans.anonymity import anonymous_billing
from clinicflow.plans.cube import monthly_practice_cube as practice_cube
from clinicflow.plans.marts import (
    RECEIPTS_TO_APPOINTMENTS_COLUMNS,
    changed_receipts,
    dim_receipts,
    fct_accounting_documents,
    fct_receipts_to_appointments,
)
from clinicflow.plans.patients import active_patients_by_employee as active_patients
from clinicflow.plans.patients import dim_patients, patient_identities, patient_sketches, treatment_episodes
from clinicflow.plans.staging import STAGING_MODELS
from clinicflow.sources.extract import EXTRACTS
from clinicflow.plans.practice import PracticeData
from clinicflow.sources.schemas import RAW_SOURCES
from clinicflow.sources.store import Published, lake_root, read_table, replace_table, table_exists, update_table

RAW_TABLES = tuple(RAW_SOURCES)
CORE_TABLES = ("fct_receipts_to_appointments", "fct_accounting_documents", "dim_receipts")
SERVING_TABLES = ("fct_receipts_to_appointments", "dim_receipts")
# Which staged tables' error checks block which core table.
CORE_INPUTS: dict[str, tuple[str, ...]] = {
    "fct_receipts_to_appointments": ("stg_receipts", "stg_appointments"),
    "dim_receipts": ("stg_receipts", "stg_appointments"),
    "fct_accounting_documents": ("stg_invoices", "stg_invoice_line_items"),
}

CHANGED_SINCE = dt.date(2026, 12, 1)


def default_root(spark: SparkSession, source_dir: str) -> str:
    """Table root for one source snapshot, inside the session's warehouse directory."""
    label = re.sub(r"[^A-Za-z0-9]+", "_", source_dir.rstrip("/").rsplit("/", 1)[-1]).strip("_") or "practice"
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{lake_root(spark)}/clinicflow/{label}-{digest}"


def resolve_root(spark: SparkSession, source_dir: str, root: str | None) -> str:
    return root or default_root(spark, source_dir)


def _published_rows(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """The few-row run summary (one row per table) as a DataFrame."""
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- raw layer


def extract_to_raw(sources: Mapping[str, DataFrame], raw_name: str, root: str) -> Published:
    """Mask one source table and publish it as a raw table (full replacement)."""
    masked = EXTRACTS[raw_name](sources[RAW_SOURCES[raw_name]])
    return replace_table(masked, root, "raw", raw_name)


def _extract_job(spark: SparkSession, source_dir: str, raw_name: str, root: str | None) -> DataFrame:
    source = RAW_SOURCES[raw_name]
    sources = {source: PracticeData(spark, source_dir).source(source)}
    published = extract_to_raw(sources, raw_name, resolve_root(spark, source_dir, root))
    return spark.read.parquet(published.path)


def extract_appointments(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish raw appointments (free-text note hashed); returns the landed table."""
    return _extract_job(spark, source_dir, "raw_appointments", root)


def extract_employees(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish raw staff rows (password and bank columns left out); returns the landed table."""
    return _extract_job(spark, source_dir, "raw_employees", root)


def extract_receipts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish raw prescriptions (patient, insurance number and doctor hashed); returns the landed table."""
    return _extract_job(spark, source_dir, "raw_receipts", root)


def extract_invoices(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish raw invoices (private recipients' names hashed); returns the landed table."""
    return _extract_job(spark, source_dir, "raw_invoices", root)


def extract_invoice_line_items(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish raw invoice lines (patient hashed, birth year only); returns the landed table."""
    return _extract_job(spark, source_dir, "raw_invoice_line_items", root)


def run_concurrently(tasks: Mapping[str, Callable[[], Published]]) -> dict[str, Published]:
    """Run independent publishing jobs as concurrent Spark jobs (one driver thread each).

    Every task publishes its own table, so one failure leaves the others
    published; failures are raised together once all tasks have finished.
    """
    results, failures = {}, []
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        for name, future in futures.items():
            try:
                results[name] = future.result()
            except Exception as exc:  # collected and re-raised below
                failures.append((name, exc))
    if failures:
        names = ", ".join(name for name, _ in failures)
        raise RuntimeError(f"publishing failed for {names}") from failures[0][1]
    return results


def load_raw_layer_from(sources: Mapping[str, DataFrame], root: str) -> list[Published]:
    """Publish all five raw tables, as concurrent jobs. A failing extract leaves the
    others published and its own previous version in place; the failure is raised
    after the other extracts have finished."""
    tasks = {name: partial(extract_to_raw, sources, name, root) for name in RAW_TABLES}
    results = run_concurrently(tasks)
    return [results[name] for name in RAW_TABLES]


def _sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    data = PracticeData(spark, source_dir)
    return {name: data.source(name) for name in RAW_SOURCES.values()}


def load_raw_layer(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run the five extracts; one row per raw table with the rows landed."""
    published = load_raw_layer_from(_sources(spark, source_dir), resolve_root(spark, source_dir, root))
    return _published_rows(
        spark, "table_name string, row_count bigint", [(p.name, p.row_count) for p in published]
    )


# ---------------------------------------------------------------- core layer


def _staged(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: model(raw[raw_name]) for name, (raw_name, model) in STAGING_MODELS.items()}


def in_treatment_order(fact: DataFrame) -> DataFrame:
    # stored by prescription, then appointment date with NULLs first; the appointment id
    # breaks ties, so the range partitioning of the sort can split a busy prescription
    return fact.orderBy(F.asc("receipt_id"), F.asc_nulls_first("appointment_date"), F.asc_nulls_first("appointment_id"))


def publish_core_table(staged: Mapping[str, DataFrame], name: str, root: str) -> Published:
    """Build one core table from staged inputs and publish it.

    ``dim_receipts`` is aggregated from the published appointment fact when
    that exists, so the join is not computed twice.
    """
    spark = next(iter(staged.values())).sparkSession
    if name == "fct_receipts_to_appointments":
        df = in_treatment_order(fct_receipts_to_appointments(staged["stg_receipts"], staged["stg_appointments"]))
    elif name == "fct_accounting_documents":
        df = fct_accounting_documents(staged["stg_invoices"], staged["stg_invoice_line_items"], ordered=True)
    elif name == "dim_receipts":
        if table_exists(spark, root, "core", "fct_receipts_to_appointments"):
            fact = read_table(spark, root, "core", "fct_receipts_to_appointments")
        else:
            fact = fct_receipts_to_appointments(staged["stg_receipts"], staged["stg_appointments"])
        df = dim_receipts(fact)
    else:
        raise ValueError(f"unknown core table {name!r}")
    return replace_table(df, root, "core", name)


def _build_job(spark: SparkSession, source_dir: str, name: str, root: str | None) -> DataFrame:
    data = PracticeData(spark, source_dir)
    root = resolve_root(spark, source_dir, root)
    staged = data.staged_tables()
    if name == "dim_receipts":
        fact = fct_receipts_to_appointments(staged["stg_receipts"], staged["stg_appointments"])
        published = replace_table(dim_receipts(fact), root, "core", name)
    else:
        published = publish_core_table(staged, name, root)
    return spark.read.parquet(published.path)


def build_receipts_to_appointments(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish the appointment fact, stored in treatment order; returns the stored table."""
    return _build_job(spark, source_dir, "fct_receipts_to_appointments", root)


def build_accounting_documents(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish the accounting fact, stored newest invoice and line first; returns the stored table."""
    return _build_job(spark, source_dir, "fct_accounting_documents", root)


def build_dim_receipts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish the per-prescription, per-therapist summary; returns the stored table."""
    return _build_job(spark, source_dir, "dim_receipts", root)


def build_dim_patients(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish the pseudonymous patient table; returns the stored table."""
    data = PracticeData(spark, source_dir)
    table = dim_patients(data.raw("raw_receipts"), data.staged("stg_appointments"))
    return spark.read.parquet(replace_table(table, resolve_root(spark, source_dir, root), "core", "dim_patients").path)


def build_treatment_episodes(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish the treatment episodes of every patient; returns the stored table."""
    data = PracticeData(spark, source_dir)
    table = treatment_episodes(data.raw("raw_receipts"), data.staged("stg_appointments"))
    return spark.read.parquet(replace_table(table, resolve_root(spark, source_dir, root), "core", "fct_treatment_episodes").path)


def link_patient_identities(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish the masked identities with a common number for each person; returns the stored table."""
    table = patient_identities(PracticeData(spark, source_dir).source("src_receipts"))
    return spark.read.parquet(replace_table(table, resolve_root(spark, source_dir, root), "core", "dim_patient_identities").path)


def active_patients_by_employee(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish monthly patient sketches; returns the patients of the past twelve months, read off them."""
    data = PracticeData(spark, source_dir)
    sketches = patient_sketches(data.raw("raw_receipts"), data.staged("stg_appointments"))
    stored = replace_table(sketches, resolve_root(spark, source_dir, root), "core", "patient_sketches")
    return active_patients(spark.read.parquet(stored.path))


def share_anonymous_billing(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish billing figures that at least five patients share, and how many lines they leave out; returns the figures."""
    root = resolve_root(spark, source_dir, root)
    figures, left_out = anonymous_billing(PracticeData(spark, source_dir).staged("stg_invoice_line_items"))
    replace_table(left_out, root, "reports", "anonymous_billing_left_out")
    return spark.read.parquet(replace_table(figures, root, "shared", "anonymous_billing").path)


def monthly_practice_cube(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish appointments, prescriptions and value by month, employee and payer with all subtotals; returns the stored cube."""
    cube = practice_cube(PracticeData(spark, source_dir).receipts_to_appointments)
    return spark.read.parquet(replace_table(cube, resolve_root(spark, source_dir, root), "reports", "monthly_practice_cube").path)


def refresh_changed_receipts(
    spark: SparkSession, source_dir: str, root: str | None = None, since: dt.date = CHANGED_SINCE
) -> DataFrame:
    """Rebuild the appointment fact's rows of prescriptions changed on or after ``since``; returns these rows.

    All other stored rows stay as they are. If the fact was never published,
    it is built whole. Deleted source rows leave no change date; a full build
    catches them.
    """
    data, root = PracticeData(spark, source_dir), resolve_root(spark, source_dir, root)
    receipts, appointments = data.staged("stg_receipts"), data.staged("stg_appointments")
    changed = changed_receipts(receipts, appointments, since)
    published = rebuild_receipts(receipts, appointments, changed, root)
    return spark.read.parquet(published.path).join(changed, "receipt_id", "left_semi").select(*RECEIPTS_TO_APPOINTMENTS_COLUMNS)


def rebuild_receipts(receipts: DataFrame, appointments: DataFrame, affected: DataFrame, root: str) -> Published:
    """Replace the stored appointment fact's rows of the prescriptions in ``affected`` (``receipt_id``, each once).

    They are built anew from the staged tables; all other rows stay as they are.
    An overlapping refresh by another run is kept.
    """
    def change(stored: DataFrame | None) -> DataFrame:
        if stored is None:
            return in_treatment_order(fct_receipts_to_appointments(receipts, appointments))
        fresh = fct_receipts_to_appointments(*(df.join(affected, "receipt_id", "left_semi") for df in (receipts, appointments)))
        return in_treatment_order(stored.join(affected, "receipt_id", "left_anti").unionByName(fresh))

    return update_table(affected.sparkSession, root, "core", "fct_receipts_to_appointments", change)


@dataclass(frozen=True)
class CoreOutcome:
    table_name: str
    published: bool
    row_count: int | None


def refresh_marts_from(raw: Mapping[str, DataFrame], root: str) -> list[CoreOutcome]:
    """Write-audit-publish: stage, run the checks, publish the core tables whose inputs pass.

    The quality report is written beside the staged layer. Only its eleven
    rows reach the driver. A table whose inputs have an error check keeps
    its previous published version.
    """
    staged = _staged(raw)
    published_report = replace_table(quality.quality_report(staged), root, "staging", "quality_report")
    report = next(iter(staged.values())).sparkSession.read.parquet(published_report.path)
    failing = {r["table_name"] for r in report.where(F.col("status") == "error").select("table_name").collect()}
    passing = [name for name in CORE_TABLES if not any(table in failing for table in CORE_INPUTS[name])]
    # the two facts are independent jobs; the summary is aggregated from the published fact
    facts = [name for name in passing if name != "dim_receipts"]
    published = run_concurrently({name: partial(publish_core_table, staged, name, root) for name in facts})
    if "dim_receipts" in passing and "fct_receipts_to_appointments" in published:
        published["dim_receipts"] = publish_core_table(staged, "dim_receipts", root)
    return [
        CoreOutcome(name, True, published[name].row_count) if name in published else CoreOutcome(name, False, None)
        for name in CORE_TABLES
    ]


_CORE_SCHEMA = "table_name string, published boolean, row_count bigint"


def refresh_marts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stage, audit and publish the core tables from a source snapshot; one row per core table."""
    data = PracticeData(spark, source_dir)
    raw = {name: data.raw(name) for name in RAW_TABLES}
    outcomes = refresh_marts_from(raw, resolve_root(spark, source_dir, root))
    return _published_rows(spark, _CORE_SCHEMA, [(o.table_name, o.published, o.row_count) for o in outcomes])


def quality_report(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The eleven key checks on the staged tables, graded pass, warn or error; published beside the staged layer."""
    report = quality.quality_report(PracticeData(spark, source_dir).staged_tables())
    return spark.read.parquet(replace_table(report, resolve_root(spark, source_dir, root), "staging", "quality_report").path)


# ---------------------------------------------------------------- serving


def clustered_for_serving(name: str, df: DataFrame) -> DataFrame:
    """Lay out a serving copy for the dashboard's queries.

    The appointment fact's copy is range-partitioned by appointment date
    (the appointment id ends the key, so a busy day still splits) and sorted
    by date inside each file: the date-window reports then skip whole row
    groups by their min/max statistics. The rows are the core table's rows.
    """
    if name == "fct_receipts_to_appointments":
        return df.repartitionByRange("appointment_date", "appointment_id").sortWithinPartitions(
            "appointment_date", "appointment_id"
        )
    return df


def export_serving_from(root: str, spark: SparkSession) -> list[Published]:
    """Copy the published appointment fact and prescription summary to the serving layer."""
    tasks = {
        name: partial(replace_table, clustered_for_serving(name, read_table(spark, root, "core", name)), root, "serving", name)
        for name in SERVING_TABLES
    }
    results = run_concurrently(tasks)
    return [results[name] for name in SERVING_TABLES]


def export_serving(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Export the serving copies; builds the core tables first if they were never published."""
    root = resolve_root(spark, source_dir, root)
    if not all(table_exists(spark, root, "core", name) for name in SERVING_TABLES):
        data = PracticeData(spark, source_dir)
        refresh_marts_from({name: data.raw(name) for name in RAW_TABLES}, root)
    copies = export_serving_from(root, spark)
    return _published_rows(spark, "table_name string, row_count bigint", [(p.name, p.row_count) for p in copies])


# ---------------------------------------------------------------- end to end


def hourly_refresh_from(sources: Mapping[str, DataFrame], root: str) -> list[tuple]:
    """Extract, stage, audit, publish, then export: the scheduled refresh."""
    spark = next(iter(sources.values())).sparkSession
    raw_published = load_raw_layer_from(sources, root)
    raw = {p.name: spark.read.parquet(p.path) for p in raw_published}
    outcomes = refresh_marts_from(raw, root)
    if all(table_exists(spark, root, "core", name) for name in SERVING_TABLES):
        export_serving_from(root, spark)
    rows = [("raw", p.name, True, p.row_count) for p in raw_published]
    rows += [("core", o.table_name, o.published, o.row_count) for o in outcomes]
    return rows


def hourly_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The scheduled entry point; one row per raw and core table handled."""
    rows = hourly_refresh_from(_sources(spark, source_dir), resolve_root(spark, source_dir, root))
    return _published_rows(spark, "layer string, table_name string, published boolean, row_count bigint", rows)
