"""One practice database snapshot, with its raw, staged and core views.

``PracticeData`` wires the layers together lazily: nothing is read until a
report's DataFrame runs, and Catalyst prunes every column a report does not
need down to the Parquet scan (so, for example, the name hashes of the raw
layer are only computed by reports that use them).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from clinicflow.plans.marts import dim_receipts, fct_accounting_documents, fct_receipts_to_appointments
from clinicflow.plans.staging import STAGING_MODELS
from clinicflow.sources.extract import EXTRACTS
from clinicflow.sources.schemas import RAW_SOURCES
from clinicflow.sources.tables import read_source


class PracticeData:
    """Source snapshot in ``source_dir`` (one Parquet table per source table).

    ``source_filters`` are predicates on raw source columns applied at the
    scan, where the Parquet reader can use them to skip row groups. A job
    passes one only when its own filter on a decoded column already implies
    it (for example, a date window on appointments), so results are
    unchanged while far less is read.
    """

    def __init__(self, spark: SparkSession, source_dir: str, source_filters: Mapping[str, Column] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.source_filters = dict(source_filters or {})

    def source(self, name: str) -> DataFrame:
        df = read_source(self.spark, self.source_dir, name)
        predicate = self.source_filters.get(name)
        return df if predicate is None else df.where(predicate)

    def raw(self, name: str) -> DataFrame:
        """Masked extract of a source table, as it lands in the raw layer."""
        return EXTRACTS[name](self.source(RAW_SOURCES[name]))

    def staged(self, name: str) -> DataFrame:
        raw_name, model = STAGING_MODELS[name]
        return model(self.raw(raw_name))

    def staged_tables(self) -> dict[str, DataFrame]:
        return {name: self.staged(name) for name in STAGING_MODELS}

    @cached_property
    def receipts_to_appointments(self) -> DataFrame:
        return fct_receipts_to_appointments(self.staged("stg_receipts"), self.staged("stg_appointments"))

    @cached_property
    def receipt_summary(self) -> DataFrame:
        return dim_receipts(self.receipts_to_appointments)

    @cached_property
    def accounting_documents(self) -> DataFrame:
        return fct_accounting_documents(self.staged("stg_invoices"), self.staged("stg_invoice_line_items"))
