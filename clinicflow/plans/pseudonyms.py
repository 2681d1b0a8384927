"""Pseudonym crosswalk between this library's hashes and the legacy extract's.

The earlier extract hashed personal columns inside the practice database,
where text columns are stored as national characters, so the digest was taken
over UTF-16LE bytes; this library hashes UTF-8. Both give 32 upper-case hex
characters of SHA-512, but of different bytes, so the same patient would get
two pseudonyms. The crosswalk lists, for every personal value, both
pseudonyms, so raw history landed by either extract stays linkable. Clear
values never leave the map stage: both hashes are computed where the row is
read, and only hash pairs are shuffled for the de-duplication.

Birth dates were cast to single-byte digits before hashing in both extracts,
so their two pseudonyms agree; they are listed for completeness.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions import pseudonymize, pseudonymize_number
from clinicflow.sources.extract import private_recipient

# Byte encoding the legacy extract hashed text in (national-character columns).
LEGACY_TEXT_ENCODING = "UTF-16LE"

# (source table, column, kind) of every column the extracts hash.
PERSONAL_COLUMNS = [
    ("src_appointments", "Text", "text"),
    ("src_receipts", "PAT_Name", "text"),
    ("src_receipts", "PAT_Geburtsdatum", "number"),
    ("src_receipts", "PAT_Versichertennummer", "text"),
    ("src_receipts", "ARZ_Name", "text"),
    ("src_invoices", "Name", "text"),
    ("src_invoice_lines", "PAT_Name", "text"),
]


def legacy_pseudonymize(c: F.Column, kind: str, encoding: str = LEGACY_TEXT_ENCODING) -> F.Column:
    """The pseudonym the legacy extract gave a value."""
    if kind == "number":
        return pseudonymize_number(c)
    return pseudonymize(c, encoding=encoding)


def pseudonym_crosswalk(sources: Mapping[str, DataFrame], encoding: str = LEGACY_TEXT_ENCODING) -> DataFrame:
    """One row per distinct (table, column, pseudonym, legacy pseudonym)."""
    parts = []
    for table, column, kind in PERSONAL_COLUMNS:
        df = sources[table]
        if table == "src_invoices":
            df = df.where(private_recipient())
        value = F.col(column)
        current = pseudonymize_number(value) if kind == "number" else pseudonymize(value)
        parts.append(
            df.where(value.isNotNull()).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                current.alias("pseudonym"),
                legacy_pseudonymize(value, kind, encoding).alias("legacy_pseudonym"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()
