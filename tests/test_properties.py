"""Column functions against plain-Python models on generated rows."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinicflow import functions as cf

EPOCH = dt.date(1801, 1, 1)
slot = st.one_of(st.none(), st.just(0), st.sampled_from([80000, 80010, 80020, 80030]))


def decode(serial):
    return None if serial in (None, 0) else EPOCH + dt.timedelta(days=serial)


def shift(a, b, c):
    """Reminder-date shift: first set slot; second of slots 2-3 unless equal to first; third unless equal to second."""
    a, b, c = decode(a), decode(b), decode(c)
    first = next((x for x in (a, b, c) if x is not None), None)
    second = next((x for x in (b, c) if x is not None), None)
    second = None if second == first else second
    third = None if c == second else c
    return first, second, third


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(slot, slot, slot), min_size=1, max_size=40))
def test_dunning_shift_matches_model(spark, rows):
    df = spark.createDataFrame(rows, "m1 int, m2 int, m3 int")
    first, second, third = cf.dunning_dates("m1", "m2", "m3")
    got = [tuple(r) for r in df.select(first, second, third).collect()]
    assert got == [shift(*row) for row in rows]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-5000, 5000), st.one_of(st.integers(-400, 400), st.integers(-3, 3))),
        min_size=1,
        max_size=40,
    )
)
def test_day_average_rounds_half_up_exactly(spark, rows):
    df = spark.createDataFrame(rows, "span bigint, n bigint")
    averages = df.select(cf.to_days_average(cf.exact_ratio(F.col("span"), F.col("n"))).alias("v"))
    want = [
        None if n == 0 else (Decimal(span) / Decimal(n)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        for span, n in rows
    ]
    if any(w is not None and abs(w) >= 1000 for w in want):
        with pytest.raises(Exception, match="does not fit"):
            averages.collect()
    else:
        assert [r.v for r in averages.collect()] == want
