"""Pseudonymization of personal columns on the way into the raw layer.

Values are replaced by the first 32 characters of the upper-case hexadecimal
SHA-512 digest. The hash is unsalted and birth dates are easy to enumerate, so
this is pseudonymization (records stay linkable), not anonymization.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.dates import birth_year

PSEUDONYM_LENGTH = 32


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pseudonymize(c: Column | str, bits: int = 512, encoding: str | None = None) -> Column:
    """Upper-case hex SHA-2 digest cut to 32 characters; NULL stays NULL.

    Text is hashed as UTF-8 unless ``encoding`` names another byte encoding
    (for example ``UTF-16LE`` for text the source stores as national
    characters). ``''`` and spaces are hashed as they are.
    """
    c = _col(c)
    payload = c if encoding is None else F.encode(c, encoding)
    return F.upper(F.substring(F.sha2(payload, bits), 1, PSEUDONYM_LENGTH))


def pseudonymize_number(c: Column | str, bits: int = 512) -> Column:
    """Hash the decimal text of a number (serial 52622 hashes ``'52622'``)."""
    return pseudonymize(_col(c).cast("bigint").cast("string"), bits)


def pseudonymize_when(c: Column | str, condition: Column, bits: int = 512, encoding: str | None = None) -> Column:
    """Hash only where ``condition`` holds; elsewhere, NULL condition included, copy."""
    return F.when(condition, pseudonymize(c, bits, encoding)).otherwise(_col(c))


def generalize_birth_year(c: Column | str) -> Column:
    """Reduce a serial birth date to its calendar year (0 gives 1801)."""
    return birth_year(c)


def suppress_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep identifying columns out of an extract; the scan never reads them."""
    return df.drop(*columns)
