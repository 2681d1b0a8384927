"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

SOURCE_TABLES = ("src_appointments", "src_receipts", "src_co_payment_states", "src_invoices", "src_invoice_lines", "src_employees")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def normalize(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.date() if value.time() == dt.time(0) else value
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def canonical(rows, ordered: bool = False) -> list[tuple]:
    out = [tuple(normalize(v) for v in row) for row in rows]
    return out if ordered else sorted(out, key=_key)


def assert_same_rows(spark_rows, ref_rows, ordered: bool = False) -> None:
    left, right = canonical(spark_rows, ordered), canonical(ref_rows, ordered)
    assert len(left) == len(right), f"{len(left)} rows against {len(right)} reference rows"
    for i, (a, b) in enumerate(zip(left, right)):
        assert a == b, f"row {i}: {a} != {b}"
