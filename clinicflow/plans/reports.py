"""Practice reports over the appointment fact and the prescription summary.

Each report is a function of the stored core table(s) and an optional report
date. ``as_of=None`` means today's date, as on the dashboard; pass a fixed
date for reproducible numbers. All of them are scan, filter, partial
aggregation, shuffle and final aggregation; windows only run over the small
aggregated result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions import (
    as_of_date,
    days_between,
    exact_ratio,
    growth_rate,
    iso_week,
    month_offset,
    payer_class,
    period_start,
    safe_ratio,
    to_days_average,
)
from clinicflow.operators import (
    cancelled,
    distinct_count_with_total,
    group_mean,
    header_rollup,
    in_calendar_year,
    not_cancelled,
    on_or_after,
    order_by_completion,
    order_treatment_history,
    period_over_period,
    period_rollup,
    pooled_ratio,
    rank_categories,
    share_of_total,
    through_day_of_month,
    uninvoiced,
    with_employee,
)
from clinicflow.plans.marts import receipt_side

# The dashboard's average appointment value starts at this date by default.
DEFAULT_AVERAGE_SINCE = dt.date(2024, 1, 1)
# The month-over-month KPIs compare the month this many months back with the one before it.
KPI_LAG_MONTHS = 2


def kpi_window_start(as_of: dt.date | None) -> F.Column:
    """First day of the comparison month (one before the KPI's "current" month)."""
    return month_offset(as_of_date(as_of), -(KPI_LAG_MONTHS + 1))


def kpi_appointments_to_date(fact: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Held appointments in the KPI month up to today's day of month, against the month before."""
    held = through_day_of_month(
        on_or_after(not_cancelled(fact), "appointment_date", kpi_window_start(as_of)), "appointment_date", as_of
    )
    return period_over_period(
        held, "appointment_date", as_of, "appointment_id", "number_of_appointments_current_month", "count",
        KPI_LAG_MONTHS,
    )


def kpi_gross_value_to_date(fact: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Gross value of held appointments in the KPI month up to today's day of month, against the month before."""
    held = through_day_of_month(
        on_or_after(not_cancelled(fact), "appointment_date", kpi_window_start(as_of)), "appointment_date", as_of
    )
    return period_over_period(
        held, "appointment_date", as_of, "appointment_gross_value", "gross_value_current_month", "sum",
        KPI_LAG_MONTHS,
    )


def kpi_appointments_full_month(fact: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Held appointments in the whole KPI month, against the whole month before."""
    held = on_or_after(not_cancelled(fact), "appointment_date", kpi_window_start(as_of))
    return period_over_period(
        held, "appointment_date", as_of, "appointment_id", "number_of_appointments_current_month", "count",
        KPI_LAG_MONTHS,
    )


def kpi_open_gross_value(fact: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Gross value of this year's appointments on prescriptions not yet invoiced (cancelled ones too)."""
    open_rows = in_calendar_year(uninvoiced(fact), "appointment_date", as_of)
    return open_rows.agg(F.sum("appointment_gross_value").alias("open_gross_value"))


def kpi_new_receipts(fact: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Prescriptions dated from three months back onward, and the value of their held appointments.

    A prescription with no held appointment yet is not counted.
    """
    recent = on_or_after(not_cancelled(fact), "receipt_date", kpi_window_start(as_of))
    return distinct_count_with_total(
        recent, "receipt_id", "appointment_gross_value", "number_of_new_receipts", "gross_value_of_new_receipts"
    )


def monthly_appointments_by_employee(fact: DataFrame) -> DataFrame:
    """Held appointments per calendar month and treating employee."""
    return period_rollup(
        not_cancelled(fact),
        "appointment_date",
        "appointment_month",
        ["appointment_employee_short"],
        {"number_of_appointments": F.count("appointment_id")},
    )


def weekly_appointments_by_employee(fact: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Held appointments per employee and ISO week number since 1 January.

    The week number carries no year, so the same week number of different
    ISO years falls into one row.
    """
    since = F.trunc(as_of_date(as_of), "year")
    held = on_or_after(not_cancelled(fact), "appointment_date", since)
    return held.groupBy("appointment_employee_short", iso_week("appointment_date").alias("iso_week")).agg(
        F.count("appointment_id").alias("number_of_appointments_per_week")
    )


def monthly_gross_value_by_employee(fact: DataFrame) -> DataFrame:
    """Gross value of held appointments per calendar month and treating employee."""
    return period_rollup(
        not_cancelled(fact),
        "appointment_date",
        "appointment_month",
        ["appointment_employee_short"],
        {"appointment_gross_value": F.sum("appointment_gross_value")},
    )


def average_gross_value_by_employee(fact: DataFrame, since: dt.date = DEFAULT_AVERAGE_SINCE) -> DataFrame:
    """Average gross value of a held appointment per employee since ``since``."""
    held = on_or_after(not_cancelled(fact), "appointment_date", since)
    averages = group_mean(held, ["appointment_employee_short"], "appointment_gross_value", "average_appointment_gross_value")
    return rank_categories(averages, "average_appointment_gross_value", "appointment_employee_short")


def monthly_payer_mix(fact: DataFrame) -> DataFrame:
    """Held appointments per month and payer class, with each class's share of its month."""
    counted = not_cancelled(fact).groupBy(
        period_start("appointment_date").alias("appointment_month"), payer_class("receipt_type").alias("receipt_type")
    ).agg(F.count("appointment_id").alias("appointments"))
    return share_of_total(counted, ["appointment_month"], "appointments", "share")


def treatment_cadence_by_employee(dim: DataFrame) -> DataFrame:
    """Average days between an employee's appointments on one prescription, pooled.

    Divides the summed spans by the summed gap counts (appointments minus one
    per prescription), so long treatments weigh more than short ones. A
    prescription without dated appointments subtracts one gap.
    """
    pooled = pooled_ratio(
        dim,
        ["appointment_employee_short"],
        F.col("days_between_first_and_last_appointment"),
        F.col("appointment_count") - F.lit(1),
        "average_days_between_appointments",
        ratio=lambda span, gaps: to_days_average(exact_ratio(span, gaps)),
    )
    return rank_categories(pooled, "average_days_between_appointments", "appointment_employee_short")


def unbilled_receipts(fact: DataFrame) -> DataFrame:
    """Prescriptions not yet invoiced, most complete first (cancelled appointments included)."""
    open_rows = with_employee(uninvoiced(fact), "receipt_employee_short")
    rolled = header_rollup(
        open_rows,
        ["receipt_id", "receipt_employee_short"],
        {
            "last_appointment_date": "appointment_date",
            "treatments_on_receipt": "number_of_treatments",
            "appointments_on_receipt": "number_of_appointments",
        },
    )
    return order_by_completion(rolled, "appointments_on_receipt", "treatments_on_receipt", tie_break="receipt_id")


def unbilled_receipts_from_staged(receipts: DataFrame, appointments: DataFrame) -> DataFrame:
    """As :func:`unbilled_receipts`, without the fact: appointments are reduced to the last
    date of each prescription first, so the join sees one short row on each side."""
    open_receipts = with_employee(uninvoiced(receipt_side(receipts)), "receipt_employee_short")
    counters = header_rollup(
        open_receipts,
        ["receipt_id", "receipt_employee_short"],
        {"treatments_on_receipt": "number_of_treatments", "appointments_on_receipt": "number_of_appointments"},
    )
    last = appointments.groupBy("receipt_id").agg(F.max("appointment_date").alias("last_appointment_date"))
    joined = counters.join(last, "receipt_id", "left").select(
        "receipt_id", "receipt_employee_short", "last_appointment_date", "treatments_on_receipt", "appointments_on_receipt"
    )
    return order_by_completion(joined, "appointments_on_receipt", "treatments_on_receipt", tie_break="receipt_id")


def treatment_history(fact: DataFrame) -> DataFrame:
    """Every prescription with its appointments in treatment order."""
    return order_treatment_history(fact)


def monthly_cancellations_by_employee(fact: DataFrame) -> DataFrame:
    """Cancelled appointments per calendar month and employee."""
    return period_rollup(
        cancelled(fact),
        "appointment_date",
        "appointment_month",
        ["appointment_employee_short"],
        {"cancelled_appointments": F.count("appointment_id")},
    )


def cancellation_rate_by_employee(fact: DataFrame) -> DataFrame:
    """Share of each employee's booked appointments that were cancelled."""
    booked = fact.where(F.col("appointment_id").isNotNull() & F.col("is_cancelled").isNotNull())
    counted = booked.groupBy("appointment_employee_short").agg(
        F.count(F.lit(1)).alias("appointments"), F.count(F.when(F.col("is_cancelled"), 1)).alias("cancelled")
    )
    return counted.withColumn("cancellation_rate", safe_ratio(F.col("cancelled"), F.col("appointments")))


def employee_workload_share(fact: DataFrame) -> DataFrame:
    """Each employee's share of a month's held appointments."""
    return share_of_total(monthly_appointments_by_employee(fact), ["appointment_month"], "number_of_appointments")


def payer_mix_by_employee(fact: DataFrame) -> DataFrame:
    """Held appointments per employee and payer class, with each class's share of the employee's total."""
    counted = not_cancelled(fact).groupBy(
        "appointment_employee_short", payer_class("receipt_type").alias("receipt_type")
    ).agg(F.count("appointment_id").alias("appointments"))
    return share_of_total(counted, ["appointment_employee_short"], "appointments")


def _month_index(c: str) -> F.Column:
    return F.year(F.col(c)) * F.lit(12) + F.month(F.col(c))


def rolling_three_month_appointments_by_employee(fact: DataFrame) -> DataFrame:
    """Held appointments per employee over the month and the two calendar months before it."""
    monthly = monthly_appointments_by_employee(fact).where(F.col("appointment_month").isNotNull())
    w = Window.partitionBy("appointment_employee_short").orderBy(_month_index("appointment_month")).rangeBetween(-2, 0)
    return monthly.withColumn("appointments_3m", F.sum("number_of_appointments").over(w))


def _monthly_gross(fact: DataFrame) -> DataFrame:
    held = not_cancelled(fact).where(F.col("appointment_date").isNotNull())
    return held.groupBy(period_start("appointment_date").alias("appointment_month")).agg(
        F.sum("appointment_gross_value").alias("gross_value")
    )


def year_over_year_gross_value(fact: DataFrame) -> DataFrame:
    """Monthly gross value of held appointments against the same month a year earlier."""
    monthly = _monthly_gross(fact)
    previous = monthly.select(
        F.add_months("appointment_month", 12).alias("appointment_month"),
        F.col("gross_value").alias("previous_year_gross_value"),
    )
    joined = monthly.join(previous, "appointment_month", "left")
    return joined.select(
        "appointment_month",
        "gross_value",
        "previous_year_gross_value",
        growth_rate(F.col("gross_value"), F.col("previous_year_gross_value")).alias("growth"),
    )


def cumulative_gross_value_by_year(fact: DataFrame) -> DataFrame:
    """Running year-to-date gross value of held appointments by month."""
    monthly = _monthly_gross(fact)
    w = (
        Window.partitionBy(F.year("appointment_month"))
        .orderBy("appointment_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = F.sum(F.coalesce(F.col("gross_value"), F.lit(0))).over(w)
    return monthly.withColumn("year_to_date_gross_value", running.cast("decimal(20,4)"))


def house_call_share_by_month(fact: DataFrame) -> DataFrame:
    """Share of a month's held appointments that belong to house-call prescriptions."""
    held = not_cancelled(fact).where(F.col("appointment_date").isNotNull())
    counted = held.groupBy(period_start("appointment_date").alias("appointment_month")).agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count(F.when(F.col("is_house_call"), 1)).alias("house_call_appointments"),
    )
    return counted.withColumn("share", safe_ratio(F.col("house_call_appointments"), F.col("appointments")))


def unbilled_value_by_employee_month(fact: DataFrame) -> DataFrame:
    """Appointments (cancelled included) on prescriptions not yet invoiced, per month and employee."""
    open_rows = uninvoiced(fact).where(F.col("appointment_id").isNotNull())
    return period_rollup(
        open_rows,
        "appointment_date",
        "appointment_month",
        ["appointment_employee_short"],
        {"open_appointments": F.count(F.lit(1)), "open_gross_value": F.sum("appointment_gross_value")},
    )


def appointment_intervals(fact: DataFrame) -> DataFrame:
    """Days between each held appointment and the previous held one of the same prescription.

    Rows are ordered by (date, appointment id) within a prescription. Only
    the first appointment of a (prescription, day) has a previous *day*; the
    others follow one on the same day (0 days). So the window runs over the
    distinct (prescription, day) pairs, whose number per prescription is
    bounded by the calendar rather than by the data, and the per-day first
    appointment comes from a partial aggregation. A prescription holding a
    large share of all rows is thus never gathered in one task.
    """
    held = not_cancelled(fact).where(F.col("appointment_date").isNotNull()).select(
        "appointment_id", "receipt_id", "appointment_date", "appointment_employee_short"
    )
    days = held.groupBy("receipt_id", "appointment_date").agg(F.min("appointment_id").alias("first_of_day"))
    by_day = Window.partitionBy("receipt_id").orderBy("appointment_date")
    days = days.withColumn("previous_day", F.lag("appointment_date").over(by_day))
    joined = held.join(days, ["receipt_id", "appointment_date"], "inner")
    previous = F.when(F.col("appointment_id") == F.col("first_of_day"), F.col("previous_day")).otherwise(
        F.col("appointment_date")
    )
    return joined.select(
        "appointment_id",
        "receipt_id",
        "appointment_date",
        "appointment_employee_short",
        previous.alias("previous_appointment_date"),
    ).withColumn("days_since_previous", days_between("previous_appointment_date", "appointment_date"))


def approx_interval_quantiles_by_employee(intervals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the gaps between appointments, per employee.

    Uses a mergeable quantile sketch per group (rank error about 1/accuracy of
    the group size), so a busy employee's gaps are never gathered in one place.
    """
    gaps = intervals.where(F.col("days_since_previous").isNotNull())
    return gaps.groupBy("appointment_employee_short").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.percentile_approx("days_since_previous", 0.5, accuracy).cast("int").alias("median_days"),
        F.percentile_approx("days_since_previous", 0.9, accuracy).cast("int").alias("p90_days"),
    )


def treatment_start_delay(fact: DataFrame) -> DataFrame:
    """Days from a prescription's date to its first held appointment."""
    held = not_cancelled(fact).where(F.col("appointment_date").isNotNull())
    first = held.groupBy("receipt_id", "receipt_date", "receipt_type").agg(
        F.min("appointment_date").alias("first_appointment_date")
    )
    return first.withColumn(
        "days_to_first_appointment", days_between("receipt_date", "first_appointment_date")
    )

