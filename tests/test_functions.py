"""Column functions on hand-checked values."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from clinicflow import functions as cf


def one(spark, column):
    return spark.range(1).select(column.alias("v")).collect()[0]["v"]


def test_serial_dates(spark):
    df = spark.createDataFrame([(0,), (70000,), (81449,), (69999,), (None,)], "s int")
    rows = df.select(
        cf.serial_date("s").alias("d"), cf.serial_date_nonzero("s").alias("nz"), cf.serial_date_floor("s").alias("fl")
    ).collect()
    assert [r.d for r in rows] == [dt.date(1801, 1, 1), dt.date(1992, 8, 27), dt.date(2024, 1, 1), dt.date(1992, 8, 26), None]
    assert rows[0].nz is None and rows[1].nz == dt.date(1992, 8, 27)
    assert [r.fl for r in rows] == [None, dt.date(1992, 8, 27), dt.date(2024, 1, 1), None, None]


DUNNING_CASES = [
    # slots 1, 2, 3 (0 = unset) -> first, second, third
    ((0, 0, 0), (None, None, None)),
    (("a", 0, 0), ("a", None, None)),
    ((0, "b", 0), ("b", None, None)),
    ((0, 0, "c"), ("c", None, "c")),
    (("a", "b", 0), ("a", "b", None)),
    (("a", 0, "c"), ("a", "c", None)),
    ((0, "b", "c"), ("b", None, "c")),
    (("a", "b", "c"), ("a", "b", "c")),
    (("a", "a", "a"), ("a", None, "a")),
    (("a", "b", "b"), ("a", "b", None)),
]


def test_dunning_truth_table(spark):
    serials = {"a": 80000, "b": 80010, "c": 80020, 0: 0}
    rows = [tuple(serials[x] for x in slots) for slots, _ in DUNNING_CASES]
    df = spark.createDataFrame(rows, "m1 int, m2 int, m3 int")
    first, second, third = cf.dunning_dates("m1", "m2", "m3")
    got = df.select(first.alias("f"), second.alias("s"), third.alias("t")).collect()
    epoch = dt.date(1801, 1, 1)

    def decode(x):
        return None if x is None else epoch + dt.timedelta(days=serials[x])

    for (slots, expected), row in zip(DUNNING_CASES, got):
        assert (row.f, row.s, row.t) == tuple(decode(x) for x in expected), slots


def test_blank_flag_and_codes(spark):
    df = spark.createDataFrame([("",), (" ",), ("D",), (None,), ("d",)], "c string")
    rows = df.select(cf.blank_to_null("c").alias("b"), cf.map_codes("c", {"D": "DE"}).alias("m")).collect()
    assert [r.b for r in rows] == [None, " ", "D", None, "d"]
    assert [r.m for r in rows] == ["unknown", "unknown", "DE", "unknown", "unknown"]
    flags = spark.createDataFrame([(0,), (1,), (5,), (None,)], "f int")
    assert [r.x for r in flags.select(cf.to_flag("f").alias("x")).collect()] == [False, True, True, None]
    assert [r.x for r in flags.select(cf.to_flag("f", False).alias("x")).collect()] == [False, True, True, False]


def test_money_overflow_fails_regardless_of_ansi(spark):
    from decimal import Decimal

    df = spark.createDataFrame([(Decimal("1000000.00"),)], "m decimal(12,2)")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            with pytest.raises(Exception, match="does not fit"):
                df.select(cf.to_money("m")).collect()
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    ok = spark.createDataFrame([(Decimal("999999.99"),), (Decimal("0.00"),)], "m decimal(12,2)")
    got = ok.select(cf.to_money("m").alias("a"), cf.to_money("m", zero_is_null=True).alias("z")).collect()
    assert got[0].a == Decimal("999999.9900") and got[1].z is None


def test_iso_week_and_growth(spark):
    assert one(spark, cf.iso_week(F.lit(dt.date(2021, 1, 1)))) == 53
    assert one(spark, cf.iso_week(F.lit(dt.date(2001, 12, 31)))) == 1
    assert one(spark, cf.growth_rate(F.lit(3), F.lit(2))) == pytest.approx(0.5)
    assert one(spark, cf.growth_rate(F.lit(23), F.lit(40))) == pytest.approx(-0.42)
    assert one(spark, cf.growth_rate(F.lit(1), F.lit(0))) is None


def test_days_average_rounds_half_up_and_fails_at_1000(spark):
    from decimal import Decimal

    assert one(spark, cf.to_days_average(cf.exact_ratio(F.lit(3), F.lit(160)))) == Decimal("0.0188")
    assert one(spark, cf.to_days_average(cf.exact_ratio(F.lit(29), F.lit(3)))) == Decimal("9.6667")
    assert one(spark, cf.to_days_average(cf.exact_ratio(F.lit(-1), F.lit(32)))) == Decimal("-0.0313")
    assert one(spark, cf.exact_ratio(F.lit(5), F.lit(0))) is None
    with pytest.raises(Exception, match="does not fit"):
        one(spark, cf.to_days_average(cf.exact_ratio(F.lit(1000), F.lit(1))))


@pytest.mark.parametrize(
    "text,bits,expected",
    [
        ("abc", 512, "DDAF35A193617ABACC417349AE204131"),
        ("", 512, "CF83E1357EEFB8BDF1542850D66D8007"),
        ("abc", 256, "BA7816BF8F01CFEA414140DE5DAE2223"),
    ],
)
def test_pseudonymize_known_digests(spark, text, bits, expected):
    assert one(spark, cf.pseudonymize(F.lit(text), bits)) == expected


def test_pseudonymize_matches_hashlib_on_german_text(spark):
    # Made-up names for the test, with umlauts, sharp s, dash, arrow and trailing space.
    values = ["Müller, Jürgen", "Straße – Weg → Ziel ", " ", "ß"]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v string")
    got = [r.h for r in df.select(cf.pseudonymize("v").alias("h")).collect()]
    assert got[:-1] == [hashlib.sha512(v.encode("utf-8")).hexdigest().upper()[:32] for v in values]
    assert got[-1] is None
    legacy = [r.h for r in df.select(cf.pseudonymize("v", encoding="UTF-16LE").alias("h")).collect()]
    assert legacy[0] == hashlib.sha512(values[0].encode("utf-16-le")).hexdigest().upper()[:32]


def test_pseudonymize_number_hashes_decimal_text(spark):
    df = spark.createDataFrame([(52622,), (0,), (None,)], "n int")
    got = [r.h for r in df.select(cf.pseudonymize_number("n").alias("h")).collect()]
    assert got == [hashlib.sha512(b"52622").hexdigest().upper()[:32], hashlib.sha512(b"0").hexdigest().upper()[:32], None]
