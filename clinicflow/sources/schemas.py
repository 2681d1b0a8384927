"""Declared schemas of the practice database's tables and of the raw layer.

Declaring the types (instead of inferring them from a sample) keeps every
landed table stable from run to run, and lets the Parquet reader skip schema
inference on large inputs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The column types that occur in the practice database.
_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "decimal(12,2)": DecimalType(12, 2),
}


def _schema(columns: str) -> StructType:
    """StructType from a ``"name type, name type"`` list (session-free, unlike ``fromDDL``)."""
    fields = []
    for item in columns.split(", "):
        name, type_name = item.split(" ")
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


# Source tables as the practice database exposes them (legacy German names).
SOURCE_SCHEMAS: dict[str, StructType] = {
    "src_appointments": _schema(
        "Nr bigint, REZ_Nr bigint, Datum int, MIT_Kurzname string, Brutto decimal(12,2), "
        "Zuzahlung decimal(12,2), Kennzeichen string, Ausgefallen int, Multi int, Begruendung string, "
        "Text string, ChangeDate int, ChangeTime int, BereitsErhalten int, Teletherapie int, "
        "AzhUnterbrechung int, DcStatus int"
    ),
    "src_co_payment_states": _schema("Status bigint, Bezeichnung string, Offen int"),
    "src_employees": _schema(
        "Nr bigint, Kurzname string, Name string, Nachname string, Vorname string, Titel string, "
        "Geschlecht string, Geburtsdatum int, IK string, Abrechnungscode string, Passwort string, "
        "Kontonummer string, Kreditinstitut string, BLZ string, Qualifikation string, Sollzeit int, "
        "Ort string, Notiz string, Ausgeschieden int, ChangeDate int, ChangeTime int"
    ),
    "src_receipts": _schema(
        "Nr bigint, REC_Nummer string, Euro int, Art string, Datum int, Soll int, Termine int, "
        "Ausgefallen int, Verordnung int, Behandlungsbeginn int, Hausbesuch int, Heim int, Bericht int, "
        "Gruppentherapie int, Kilometer decimal(12,2), Brutto decimal(12,2), Zuzahlung decimal(12,2), "
        "Pauschale decimal(12,2), Netto decimal(12,2), MwSt decimal(12,2), Ausfall decimal(12,2), "
        "ZUZ_Status int, ZUZ_Datum int, ZUZ_MIT_Kurzname string, ZUZ_Betrag decimal(12,2), "
        "ZUZ_Mahnung int, Eigenanteil decimal(12,2), MIT_Kurzname string, KAS_IK string, "
        "KAS_Name string, ChangeDate int, ChangeTime int, PAT_Name string, PAT_Geburtsdatum int, "
        "PAT_Versichertennummer string, ARZ_Name string, DIA_Diagnose string, Diagnosetext string, "
        "Heilmittelbereich string, Zustand string"
    ),
    "src_invoices": _schema(
        "Id bigint, Nr bigint, Nummer string, StornoNummer string, Nachberechnung int, REZ_Nr bigint, "
        "SEN_Nr bigint, Art string, Datum int, Von int, Bis int, Faelligkeitsdatum int, Mahndatum_1 int, "
        "Mahndatum_2 int, Mahndatum_3 int, Eingangsdatum int, ChangeDate int, ChangeTime int, "
        "EMP_Nr bigint, KAS_IK string, Name string, Land string, PLZ string, Ort string, "
        "Zustand string, Versendet int, Betrag decimal(12,2), MwSt decimal(12,2), "
        "Teilzahlung decimal(12,2), Kuerzung decimal(12,2), Rezepte int"
    ),
    "src_invoice_lines": _schema(
        "Nr bigint, RZE_Nr int, Euro int, PAT_Name string, PAT_Geburtsdatum int, "
        "PAT_Versichertennummer string, PAT_Status string, REZ_Nr bigint, LEI_Nummer string, Von int, "
        "Bis int, Faktor decimal(12,2), Anzahl int, Brutto decimal(12,2), Zuzahlung decimal(12,2), "
        "Netto decimal(12,2), Eigenanteil decimal(12,2), Text string, REC_Nummer string, "
        "Abrechnungscode string, REZ_Datum int, KAS_IK string, KAS_Name string, TAR_Name string, "
        "DIA_Diagnose string, Arbeitsunfall int, Pauschale decimal(12,2), MwSt decimal(12,2), "
        "MwStSatz decimal(12,2), Einzelpreis decimal(12,2)"
    ),
}

# Raw layer: the masked extracts, with the column order and types they land with.
RAW_SCHEMAS: dict[str, StructType] = {
    "raw_appointments": SOURCE_SCHEMAS["src_appointments"],
    "raw_employees": _schema(
        "Nr bigint, Kurzname string, Name string, Nachname string, Vorname string, Titel string, "
        "Geschlecht string, Geburtsdatum int, IK string, Abrechnungscode string, Qualifikation string, "
        "Sollzeit int, Ort string, Notiz string, Ausgeschieden int, ChangeDate int, ChangeTime int"
    ),
    "raw_receipts": _schema(
        "Nr bigint, REC_Nummer string, Euro int, Art string, Datum int, Soll int, Termine int, "
        "Ausgefallen int, Verordnung int, Behandlungsbeginn int, Hausbesuch int, Heim int, Bericht int, "
        "Gruppentherapie int, Kilometer decimal(12,2), Brutto decimal(12,2), Zuzahlung decimal(12,2), "
        "Pauschale decimal(12,2), Netto decimal(12,2), MwSt decimal(12,2), Ausfall decimal(12,2), "
        "ZUZ_Status int, ZUZ_Datum int, ZUZ_MIT_Kurzname string, ZUZ_Betrag decimal(12,2), "
        "ZUZ_Mahnung int, Eigenanteil decimal(12,2), MIT_Kurzname string, KAS_IK string, "
        "KAS_Name string, ChangeDate int, ChangeTime int, PAT_Name string, PAT_Geburtsdatum string, "
        "PAT_Versichertennummer string, ARZ_Name string, DIA_Diagnose string, Diagnosetext string, "
        "Heilmittelbereich string, Zustand string"
    ),
    "raw_invoices": SOURCE_SCHEMAS["src_invoices"],
    "raw_invoice_line_items": _schema(
        "Nr bigint, RZE_Nr int, Euro int, PAT_Name string, PAT_Geburtsjahr int, PAT_Status string, "
        "REZ_Nr bigint, LEI_Nummer string, Von int, Bis int, Faktor decimal(12,2), Anzahl int, "
        "Brutto decimal(12,2), Zuzahlung decimal(12,2), Netto decimal(12,2), Eigenanteil decimal(12,2), "
        "Text string, REC_Nummer string, Abrechnungscode string, REZ_Datum int, KAS_IK string, "
        "KAS_Name string, TAR_Name string, DIA_Diagnose string, Arbeitsunfall int, "
        "Pauschale decimal(12,2), MwSt decimal(12,2), MwStSatz decimal(12,2), Einzelpreis decimal(12,2)"
    ),
}

# Which source table feeds which raw table.
RAW_SOURCES: dict[str, str] = {
    "raw_appointments": "src_appointments",
    "raw_employees": "src_employees",
    "raw_receipts": "src_receipts",
    "raw_invoices": "src_invoices",
    "raw_invoice_line_items": "src_invoice_lines",
}
