"""Value cleaning and arithmetic helpers shared by staging and reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Staged money columns; a value of 1,000,000 or more does not fit.
MONEY_TYPE = "decimal(10,4)"
# Staged average spacing in days; 1000 or more does not fit.
DAYS_TYPE = "decimal(7,4)"
# Payer classes of a prescription's or invoice's ``Art`` code.
PAYER_CLASSES = {"P": "PKV", "K": "GKV", "Z": "Sonstige"}
# Country codes of an invoice recipient.
COUNTRY_CODES = {"D": "DE"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Exactly ``''`` becomes NULL; no trimming, so ``' '`` is kept."""
    return F.nullif(_col(c), F.lit(""))


def to_flag(c: Column | str, default: bool | None = None) -> Column:
    """Non-zero is true, 0 is false; NULL stays NULL unless a default is given."""
    flag = _col(c) != F.lit(0)
    return flag if default is None else F.coalesce(flag, F.lit(default))


def _checked_decimal(c: Column, limit: int, type_name: str, label: str) -> Column:
    """Cast to a narrow decimal, failing the job rather than producing NULL.

    Spark only raises on decimal overflow under ANSI mode; the explicit check
    makes the failure independent of the session's settings.
    """
    too_big = F.abs(c) >= F.lit(limit)
    message = F.concat(F.lit(f"{label} does not fit {type_name}: "), c.cast("string"))
    return F.when(too_big, F.raise_error(message)).otherwise(c).cast(type_name)


def to_money(c: Column | str, zero_is_null: bool = False) -> Column:
    """Cast an amount to decimal(10,4); optionally treat 0 as "no amount"."""
    c = _col(c)
    if zero_is_null:
        c = F.nullif(c, F.lit(0))
    return _checked_decimal(c, 1_000_000, MONEY_TYPE, "amount")


def to_days_average(c: Column) -> Column:
    """Round a (decimal) day average half-up to decimal(7,4), failing at 1000 or more."""
    rounded = F.round(c, 4)
    return _checked_decimal(rounded, 1000, DAYS_TYPE, "average days")


def exact_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as an exact decimal quotient; NULL when ``den`` is 0 or NULL.

    Integer inputs are divided as decimals so that later half-up rounding sees
    the true quotient rather than its nearest double.
    """
    num, den = _col(num), _col(den)
    return F.when(den != F.lit(0), num.cast("decimal(20,0)") / den.cast("decimal(20,0)"))


def flag(condition: Column) -> Column:
    """A boolean that is never NULL: a NULL condition counts as false."""
    return F.coalesce(condition, F.lit(False))


def map_codes(c: Column | str, mapping: Mapping[str, str], default: str = "unknown") -> Column:
    """Exact, case-sensitive code lookup; anything else, NULL included, is ``default``."""
    c = _col(c)
    out = None
    for code, label in mapping.items():
        out = F.when(c == F.lit(code), F.lit(label)) if out is None else out.when(c == F.lit(code), F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def payer_class(c: Column | str) -> Column:
    """``P`` private (PKV), ``K`` statutory (GKV), ``Z`` other; anything else unknown."""
    return map_codes(c, PAYER_CLASSES)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """Floating-point division, even of integers or decimals; NULL for a zero divisor."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def growth_rate(current: Column | str, previous: Column | str) -> Column:
    """Ratio of two periods rounded to two places, then minus 1.

    The current value is multiplied by 100 before the division, so that a
    ratio of exactly half a hundredth is rounded away from zero (23 against
    40 gives 57.5, hence 0.58).
    """
    hundredfold = _col(current).cast("double") * F.lit(100.0)
    return F.round(safe_ratio(hundredfold, previous)) / F.lit(100.0) - F.lit(1.0)
