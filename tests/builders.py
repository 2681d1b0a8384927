"""Build small source tables in tests, with every unspecified column NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from clinicflow.functions import SERIAL_EPOCH
from clinicflow.sources.schemas import SOURCE_SCHEMAS


def serial(day: dt.date) -> int:
    """Serial day number of a date (days since 1801-01-01)."""
    return (day - SERIAL_EPOCH).days


def d2024(month: int, day: int) -> int:
    return serial(dt.date(2024, month, day))


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def source_table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SOURCE_SCHEMAS[name]
    unknown = {k for row in rows for k in row} - set(schema.names)
    assert not unknown, f"unknown columns {unknown}"
    data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(data, schema)


def small_practice(spark: SparkSession) -> dict[str, DataFrame]:
    """Four prescriptions and nine appointments in spring 2024 (made up for the test).

    Prescription 1 is invoiced and short of appointments; 3 has none; 4 has a
    session without a date. Appointment 22 has a blank employee and is
    cancelled; appointment 99 points to a prescription that does not exist.
    """
    receipts = [
        {"Nr": 1, "REC_Nummer": "R1", "Art": "K", "Datum": d2024(3, 1), "Soll": 6, "Termine": 4, "MIT_Kurzname": "AB"},
        {"Nr": 2, "REC_Nummer": "", "Art": "P", "Datum": d2024(4, 1), "Soll": 4, "Termine": 3, "MIT_Kurzname": "CD"},
        {"Nr": 3, "REC_Nummer": "", "Art": "Z", "Datum": d2024(5, 1), "Soll": 6, "Termine": 0, "MIT_Kurzname": "AB"},
        {"Nr": 4, "REC_Nummer": "", "Art": "X", "Datum": d2024(2, 1), "Soll": 0, "Termine": 1, "MIT_Kurzname": "CD"},
    ]
    appointments = [
        (10, 1, d2024(3, 4), "AB", 0, 40),
        (11, 1, d2024(3, 18), "AB", 0, 40),
        (12, 1, d2024(4, 2), "AB", 0, 50),
        (13, 1, d2024(4, 9), "AB", 1, 50),
        (20, 2, d2024(4, 10), "CD", 0, 60),
        (21, 2, d2024(4, 20), "CD", 0, 60),
        (22, 2, d2024(4, 25), "", 1, 30),
        (40, 4, 0, "CD", 0, 10),
        (99, 77, d2024(4, 3), "AB", 0, 999),
    ]
    return {
        "src_receipts": source_table(spark, "src_receipts", receipts),
        "src_appointments": source_table(
            spark,
            "src_appointments",
            [
                {"Nr": nr, "REZ_Nr": rez, "Datum": datum, "MIT_Kurzname": emp, "Ausgefallen": off, "Brutto": money(gross)}
                for nr, rez, datum, emp, off, gross in appointments
            ],
        ),
    }
