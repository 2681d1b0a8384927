"""Releases: versions of several tables that belong together.

A release is one small record, ``<root>/_releases/<number>``, that names one
version of each table. Creating the record switches readers of the release to
all of its tables at once; until then nobody sees any of them.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.plans import quality
from clinicflow.plans.marts import dim_receipts, fct_receipts_to_appointments
from clinicflow.plans.pipeline import SERVING_TABLES, clustered_for_serving, in_treatment_order, resolve_root
from clinicflow.plans.practice import PracticeData
from clinicflow.sources.store import (
    FileSystem,
    Overtaken,
    add_record,
    newest_version,
    numbered_records,
    publish_version,
    table_path,
    write_version,
)

RELEASED = tuple((layer, name) for layer in ("core", "serving") for name in SERVING_TABLES)
KEPT_RELEASES = 2  # the current one and the one before it, which readers may still be using


def releases(spark: SparkSession, root: str) -> list[dict[str, str]]:
    """The published releases, newest first: each table's folder by ``layer.name``."""
    return [json.loads(text) for _, text in numbered_records(spark, f"{root}/_releases") if text]


def read_release(spark: SparkSession, root: str, back: int = 0) -> dict[str, DataFrame]:
    """All tables of the current release, or of one ``back`` releases ago, by ``layer.name``."""
    found = releases(spark, root)
    if len(found) <= back:
        raise FileNotFoundError(f"{root} has {len(found)} releases")
    return {table: spark.read.parquet(f"{root}/{path}") for table, path in found[back].items()}


def _totals(name: str, table: DataFrame) -> tuple[int, int]:
    """Rows, and the held appointments that fact and summary must agree on."""
    if name == "dim_receipts":
        held = F.coalesce(F.sum("appointment_count"), F.lit(0))
    else:
        held = F.count(F.when(~F.col("is_cancelled") & F.col("appointment_employee_short").isNotNull(), F.col("appointment_date")))
    return tuple(table.agg(F.count(F.lit(1)), held).first())


def publish_core_release_from(receipts: DataFrame, appointments: DataFrame, root: str) -> dict[tuple[str, str], tuple[int, int]] | None:
    """Build, audit and publish the released tables from staged rows; rows and held appointments of each table.

    Returns None, and leaves the current release as it is, if an error check
    fails or if another run has published a release since this one began.
    """
    spark, folder = receipts.sparkSession, f"{root}/_releases"
    newest = max(map(int, FileSystem(spark, folder).names(folder)), default=0)
    staged = {"stg_receipts": receipts, "stg_appointments": appointments}
    checks = [check for check in quality.STAGING_CHECKS if check.table_name in staged]
    if not quality.quality_report(staged, checks).where("status = 'error'").isEmpty():
        return None
    paths = {}

    def write(layer: str, name: str, rows: DataFrame) -> DataFrame:
        paths[layer, name] = write_version(rows, root, layer, name)
        return spark.read.parquet(paths[layer, name])

    fact = write("core", "fct_receipts_to_appointments", in_treatment_order(fct_receipts_to_appointments(receipts, appointments)))
    core = {"fct_receipts_to_appointments": fact, "dim_receipts": write("core", "dim_receipts", dim_receipts(fact))}
    copies = {name: write("serving", name, clustered_for_serving(name, table)) for name, table in core.items()}
    totals = {(layer, name): _totals(name, {"core": core, "serving": copies}[layer][name]) for layer, name in RELEASED}
    if len({held for _, held in totals.values()}) != 1:
        raise ValueError(f"fact and summary disagree on held appointments: {totals}")
    record = {f"{layer}.{name}": path.removeprefix(f"{root}/") for (layer, name), path in paths.items()}
    try:
        add_record(spark, folder, json.dumps(record), after=newest)
    except Overtaken:
        return None
    for (layer, name), path in paths.items():  # for those who read single tables
        publish_version(spark, path, root, layer, name)
    return totals


def publish_core_release(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish the appointment fact, the prescription summary and their serving copies as one release; one row per table."""
    data, root = PracticeData(spark, source_dir), resolve_root(spark, source_dir, root).rstrip("/")
    totals = publish_core_release_from(data.staged("stg_receipts"), data.staged("stg_appointments"), root)
    rows = [(layer, name, totals is not None, *(totals[layer, name] if totals else (None, None))) for layer, name in RELEASED]
    return spark.createDataFrame(rows, "layer string, table_name string, published boolean, row_count bigint, held_appointments bigint")


def superseded_versions(spark: SparkSession, root: str, layer: str, name: str) -> list[str]:
    """Folders of a table's published versions that may be deleted.

    The newest version and those of the current and the previous release are
    needed. Versions that were never published are not listed, as a run may
    still be writing them.
    """
    root = root.rstrip("/")
    home, found = table_path(root, layer, name), releases(spark, root)
    needed = {newest_version(spark, root, layer, name)[1]}
    needed |= {f"{root}/{release[f'{layer}.{name}']}" for release in found[:KEPT_RELEASES] if f"{layer}.{name}" in release}
    published = {f"{home}/{version}" for _, version in numbered_records(spark, f"{home}/_published") if version}
    published |= {f"{root}/{release[f'{layer}.{name}']}" for release in found if f"{layer}.{name}" in release}
    present = {f"{home}/{version}" for version in FileSystem(spark, home).names(home)}
    return sorted((published & present) - needed)
