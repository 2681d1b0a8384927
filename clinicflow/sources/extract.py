"""Extracts: source rows to raw rows, with personal data masked.

Each extract is a single narrow projection (no filter, no shuffle): every
source row lands once, repeated rows included. Masking happens in the same
projection that reads the row, so an unmasked personal column is never
written or cached. The result is conformed to the raw layer's declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.privacy import (
    generalize_birth_year,
    pseudonymize,
    pseudonymize_number,
    pseudonymize_when,
    suppress_columns,
)
from clinicflow.sources.schemas import RAW_SCHEMAS
from clinicflow.sources.tables import conform_schema

# Staff columns that hold a password or bank data; never extracted.
EMPLOYEE_SECRET_COLUMNS = ("Passwort", "Kontonummer", "Kreditinstitut", "BLZ")
# Invoice-line columns never extracted: the patient's insurance number.
INVOICE_LINE_SUPPRESSED_COLUMNS = ("PAT_Versichertennummer",)


def _masked(src: DataFrame, raw_name: str, replacements: dict) -> DataFrame:
    """Project ``src`` onto a raw schema, substituting masked expressions."""
    schema = RAW_SCHEMAS[raw_name]
    cols = [replacements[f.name].alias(f.name) if f.name in replacements else F.col(f.name) for f in schema.fields]
    return conform_schema(src.select(*cols), schema)


def extract_appointments(src: DataFrame, encoding: str | None = None) -> DataFrame:
    """Appointments: the free-text note may name the patient, so it is hashed."""
    return _masked(src, "raw_appointments", {"Text": pseudonymize("Text", encoding=encoding)})


def extract_employees(src: DataFrame) -> DataFrame:
    """Staff: everything but the password and bank columns, unmasked."""
    return _masked(suppress_columns(src, EMPLOYEE_SECRET_COLUMNS), "raw_employees", {})


def extract_receipts(src: DataFrame, encoding: str | None = None) -> DataFrame:
    """Prescriptions: hash patient name, birth date, insurance number and doctor.

    Free-text diagnosis stays readable, as in the long-standing extract.
    """
    return _masked(
        src,
        "raw_receipts",
        {
            "PAT_Name": pseudonymize("PAT_Name", encoding=encoding),
            "PAT_Geburtsdatum": pseudonymize_number("PAT_Geburtsdatum"),
            "PAT_Versichertennummer": pseudonymize("PAT_Versichertennummer", encoding=encoding),
            "ARZ_Name": pseudonymize("ARZ_Name", encoding=encoding),
        },
    )


def private_recipient(ik: str = "KAS_IK") -> F.Column:
    """A recipient without insurer id (blank or spaces only) is a private person.

    A NULL id is not treated as private; that recipient's name stays readable.
    """
    return F.rtrim(F.col(ik)) == F.lit("")


def extract_invoices(src: DataFrame, encoding: str | None = None) -> DataFrame:
    """Invoices: hash the recipient's name when the recipient is a private person."""
    return _masked(src, "raw_invoices", {"Name": pseudonymize_when("Name", private_recipient(), encoding=encoding)})


def extract_invoice_line_items(src: DataFrame, encoding: str | None = None) -> DataFrame:
    """Invoice lines: hash the patient name, keep only the birth year, drop the insurance number."""
    return _masked(
        suppress_columns(src, INVOICE_LINE_SUPPRESSED_COLUMNS),
        "raw_invoice_line_items",
        {
            "PAT_Name": pseudonymize("PAT_Name", encoding=encoding),
            "PAT_Geburtsjahr": generalize_birth_year("PAT_Geburtsdatum"),
        },
    )


EXTRACTS = {
    "raw_appointments": extract_appointments,
    "raw_employees": extract_employees,
    "raw_receipts": extract_receipts,
    "raw_invoices": extract_invoices,
    "raw_invoice_line_items": extract_invoice_line_items,
}
