"""Date helpers for the practice database's serial dates and for report periods.

The practice software stores every date as an integer number of days since
1801-01-01. Columns differ in how they mark "no date": most keep 0 (which then
decodes to 1801-01-01), some invoice dates treat 0 as missing, and the
appointment date treats anything before a plausibility floor as missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day 0 of the practice software's serial date.
SERIAL_EPOCH = dt.date(1801, 1, 1)
# Serial 70000 is 1992-08-27; earlier appointment dates are typing errors.
PLAUSIBLE_APPOINTMENT_FLOOR = 70000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def serial_date(c: Column | str) -> Column:
    """Decode a serial day number; 0 stays 1801-01-01, NULL stays NULL."""
    return F.date_add(F.lit(SERIAL_EPOCH), _col(c).cast("int"))


def serial_date_nonzero(c: Column | str) -> Column:
    """Decode a serial day number, treating 0 as "no date"."""
    return serial_date(F.nullif(_col(c), F.lit(0)))


def serial_date_floor(c: Column | str, floor: int = PLAUSIBLE_APPOINTMENT_FLOOR) -> Column:
    """Decode a serial day number, treating values below ``floor`` as missing."""
    c = _col(c)
    return F.when(c >= F.lit(floor), serial_date(c))


def dunning_dates(m1: Column | str, m2: Column | str, m3: Column | str) -> tuple[Column, Column, Column]:
    """Shift three sparse reminder slots into first, second and third reminder.

    The slots are filled irregularly (slot 2 or 3 can be set without slot 1).
    ``first`` is the first set slot; ``second`` the first set slot of 2 and 3
    unless it equals ``first``; ``third`` is slot 3 unless it equals ``second``.
    The third date is compared only with the second, so a lone slot 3 shows up
    as both first and third reminder; this is the long-standing behaviour of the
    staged table and is kept so the reminder history stays comparable.
    """
    a, b, c = serial_date_nonzero(m1), serial_date_nonzero(m2), serial_date_nonzero(m3)
    first = F.coalesce(a, b, c)
    second = F.nullif(F.coalesce(b, c), first)
    third = F.nullif(c, second)
    return first, second, third


def birth_year(serial: Column | str) -> Column:
    """Calendar year of a serial birth date (0 gives 1801)."""
    return F.year(serial_date(serial))


def age_in_year(serial: Column | str, year_of_birth: Column | str) -> Column:
    """Year of a serial date minus a birth year; birthdays are ignored."""
    return F.year(serial_date(serial)) - _col(year_of_birth)


def period_start(c: Column | str, unit: str = "month") -> Column:
    """First day of the month or year of a date, as a date (not a timestamp)."""
    return F.trunc(_col(c), unit)


def month_offset(c: Column | str | dt.date, n: int) -> Column:
    """First day of the month of ``c`` shifted by ``n`` months."""
    if isinstance(c, dt.date):
        c = F.lit(c)
    return F.add_months(F.trunc(_col(c), "month"), n)


def iso_week(c: Column | str) -> Column:
    """ISO 8601 week number (1-53) without its year."""
    return F.weekofyear(_col(c))


def calendar_parts(c: Column | str) -> tuple[Column, Column, Column]:
    """Calendar year, day of month and ISO week number of a date."""
    c = _col(c)
    return F.year(c), F.dayofmonth(c), F.weekofyear(c)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.datediff(_col(end), _col(start))


def serial_on_or_after(c: Column | str, start: Column | dt.date) -> Column:
    """Raw-serial form of ``decoded date >= start``, for filtering at the scan."""
    start = F.lit(start) if isinstance(start, dt.date) else start
    return _col(c) >= F.datediff(start, F.lit(SERIAL_EPOCH))


def serial_before(c: Column | str, end: Column | dt.date) -> Column:
    """Raw-serial form of ``decoded date < end``."""
    end = F.lit(end) if isinstance(end, dt.date) else end
    return _col(c) < F.datediff(end, F.lit(SERIAL_EPOCH))


def as_of_date(as_of: dt.date | None) -> Column:
    """The report date: a fixed date, or today's date when ``None``."""
    return F.current_date() if as_of is None else F.lit(as_of)
