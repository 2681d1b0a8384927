"""Column functions: serial dates, value cleaning, ratios and pseudonyms."""

from clinicflow.functions.dates import (
    PLAUSIBLE_APPOINTMENT_FLOOR,
    SERIAL_EPOCH,
    age_in_year,
    as_of_date,
    birth_year,
    calendar_parts,
    days_between,
    dunning_dates,
    iso_week,
    month_offset,
    period_start,
    serial_date,
    serial_date_floor,
    serial_before,
    serial_date_nonzero,
    serial_on_or_after,
)
from clinicflow.functions.privacy import (
    generalize_birth_year,
    pseudonymize,
    pseudonymize_number,
    pseudonymize_when,
    suppress_columns,
)
from clinicflow.functions.values import (
    COUNTRY_CODES,
    DAYS_TYPE,
    MONEY_TYPE,
    PAYER_CLASSES,
    blank_to_null,
    exact_ratio,
    flag,
    growth_rate,
    map_codes,
    payer_class,
    safe_ratio,
    to_days_average,
    to_flag,
    to_money,
)

__all__ = [
    "COUNTRY_CODES",
    "DAYS_TYPE",
    "MONEY_TYPE",
    "PAYER_CLASSES",
    "PLAUSIBLE_APPOINTMENT_FLOOR",
    "SERIAL_EPOCH",
    "age_in_year",
    "as_of_date",
    "birth_year",
    "blank_to_null",
    "calendar_parts",
    "days_between",
    "dunning_dates",
    "exact_ratio",
    "flag",
    "generalize_birth_year",
    "growth_rate",
    "iso_week",
    "map_codes",
    "month_offset",
    "payer_class",
    "period_start",
    "pseudonymize",
    "pseudonymize_number",
    "pseudonymize_when",
    "safe_ratio",
    "serial_date",
    "serial_date_floor",
    "serial_before",
    "serial_date_nonzero",
    "serial_on_or_after",
    "suppress_columns",
    "to_days_average",
    "to_flag",
    "to_money",
]
