"""Billing reports over the staged invoices and invoice lines.

Where invoices meet their lines, the lines are aggregated per invoice number
first and only then joined, so a collective invoice with hundreds of lines (or
the blank draft number) is one row on the join's probe side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions import as_of_date, days_between, payer_class, period_start, safe_ratio
from clinicflow.operators import not_cancelled
from clinicflow.plans.audits import row_digest

# Patient age bands for billed lines (inclusive bounds).
AGE_BANDS = [("0-17", 0, 17), ("18-39", 18, 39), ("40-59", 40, 59), ("60-79", 60, 79), ("80-120", 80, 120)]
# Days-past-due buckets for open receivables (inclusive upper bounds).
AGING_BUCKETS = [("1-30", 30), ("31-60", 60), ("61-90", 90)]


def invoice_line_reconciliation(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Each invoice's gross total against the sum of the lines carrying its number."""
    per_number = lines.groupBy("invoice_number").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("total_gross").alias("lines_total_gross")
    )
    joined = invoices.select("invoice_id", "invoice_number", "total_gross").join(per_number, "invoice_number", "left")
    return joined.select(
        "invoice_id",
        "invoice_number",
        "total_gross",
        F.coalesce(F.col("line_count"), F.lit(0)).alias("line_count"),
        "lines_total_gross",
        (F.col("total_gross") - F.coalesce(F.col("lines_total_gross"), F.lit(0))).alias("difference"),
    )


def cancellation_invoice_pairs(invoices: DataFrame) -> DataFrame:
    """Each reversal next to the invoice it reverses, with the netted gross amount."""
    reversals = invoices.where(F.col("cancellation_invoice_number").isNotNull()).select(
        F.col("invoice_id").alias("reversal_invoice_id"),
        F.col("invoice_number").alias("reversal_invoice_number"),
        F.col("total_gross").alias("reversal_total_gross"),
        F.col("cancellation_invoice_number").alias("reversed_number"),
    )
    # a reversal's number is never blank (blank is staged as NULL), so blank drafts cannot be
    # reversed; leaving them out keeps a large blank-number group away from the join
    originals = invoices.where(F.col("invoice_number").isNotNull() & (F.col("invoice_number") != F.lit(""))).select(
        F.col("invoice_number").alias("reversed_number"),
        F.col("invoice_id").alias("original_invoice_id"),
        F.col("total_gross").alias("original_total_gross"),
    )
    paired = reversals.join(originals, "reversed_number", "left")
    return paired.select(
        "reversal_invoice_id",
        "reversal_invoice_number",
        "reversal_total_gross",
        "original_invoice_id",
        "original_total_gross",
        (F.col("reversal_total_gross") + F.col("original_total_gross")).alias("net_total_gross"),
    )


def dunning_level() -> F.Column:
    """Highest reminder stage reached, from the staged (shifted) reminder dates."""
    return (
        F.when(F.col("third_dunning_date").isNotNull(), 3)
        .when(F.col("second_dunning_date").isNotNull(), 2)
        .when(F.col("first_dunning_date").isNotNull(), 1)
        .otherwise(0)
    )


def dunning_stage_summary(invoices: DataFrame) -> DataFrame:
    """Invoices and gross amount per invoice month by highest reminder stage."""
    return invoices.groupBy(
        period_start("invoice_date").alias("invoice_month"), dunning_level().alias("dunning_level")
    ).agg(F.count(F.lit(1)).alias("invoices"), F.sum("total_gross").alias("total_gross"))


def _aging_bucket(days: F.Column) -> F.Column:
    out = F.when(days <= 0, F.lit("not_due"))
    for label, upper in AGING_BUCKETS:
        out = out.when(days <= upper, F.lit(label))
    return out.otherwise(F.lit("over_90"))


def open_receivables_aging(invoices: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Unpaid, unreversed invoice amounts by recipient type and days past due at ``as_of``."""
    as_of_col = as_of_date(as_of)
    reversed_numbers = (
        invoices.where(F.col("cancellation_invoice_number").isNotNull())
        .select(F.col("cancellation_invoice_number").alias("invoice_number"))
        .distinct()
    )
    open_invoices = invoices.where(
        F.col("receipt_date").isNull()
        & (F.col("invoice_date") <= as_of_col)
        & (F.col("total_gross") > 0)
        & F.col("cancellation_invoice_number").isNull()
    ).join(reversed_numbers, "invoice_number", "left_anti")
    nothing = F.lit(0).cast("decimal(10,4)")  # as the amounts, so the sum gets no wider type
    open_amount = (
        F.coalesce(F.col("total_gross"), nothing)
        - F.coalesce(F.col("partial_payment"), nothing)
        - F.coalesce(F.col("deduction"), nothing)
    )
    days = days_between(F.col("due_date"), as_of_col)
    return open_invoices.groupBy("invoice_recipient_type", _aging_bucket(days).alias("bucket")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum(open_amount).alias("open_amount")
    )


def days_to_payment_by_recipient_type(invoices: DataFrame) -> DataFrame:
    """Average days from invoice to payment received, per recipient type and invoice year."""
    paid = invoices.where(F.col("receipt_date").isNotNull() & (F.col("total_gross") > 0))
    return paid.groupBy("invoice_recipient_type", F.year("invoice_date").alias("invoice_year")).agg(
        F.count(F.lit(1)).alias("paid_invoices"),
        # exact integer sum, one division: the same double on every engine
        safe_ratio(F.sum(days_between("invoice_date", "receipt_date").cast("bigint")), F.count(F.lit(1))).alias(
            "average_days_to_payment"
        ),
    )


def deduction_rate_by_insurer(invoices: DataFrame) -> DataFrame:
    """Share of invoiced gross that each insurer deducted."""
    billed = invoices.where(F.col("ik_number").isNotNull() & (F.col("total_gross") > 0))
    summed = billed.groupBy("ik_number").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("total_gross").alias("total_gross"),
        F.coalesce(F.sum("deduction"), F.lit(0)).cast("decimal(20,4)").alias("total_deduction"),
    )
    return summed.withColumn("deduction_rate", safe_ratio(F.col("total_deduction"), F.col("total_gross")))


def billed_amount_per_receipt(lines: DataFrame) -> DataFrame:
    """Gross and net billed per prescription, with the per-prescription flat fee counted once."""
    return lines.groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.sum("total_gross").alias("billed_gross"),
        F.sum("total_net").alias("billed_net"),
        F.max("flat_rate").alias("flat_rate_once"),
    )


def revenue_by_insurer_month(lines: DataFrame) -> DataFrame:
    """Billed gross and co-payments per insurer and month of prescription."""
    return lines.groupBy("insurance_name", period_start("invoice_date").alias("prescription_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_gross").alias("gross"),
        F.sum("supplement").alias("supplement"),
    )


def age_band(age: F.Column) -> F.Column:
    """Age band of a patient age; an unknown birth date (decoded as 1801) is implausible."""
    out = F.when(age.isNull(), F.lit("unknown")).when((age < 0) | (age > 120), F.lit("implausible"))
    for label, low, high in AGE_BANDS:
        out = out.when(age.between(low, high), F.lit(label))
    return out


def patient_age_bands(lines: DataFrame) -> DataFrame:
    """Billed lines and gross value per patient age band."""
    return lines.groupBy(age_band(F.col("patient_age")).alias("age_band")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_gross").alias("gross")
    )


def monthly_new_receipts_by_payer(receipts: DataFrame) -> DataFrame:
    """New prescriptions per month of issue and payer class, with treatments prescribed."""
    return receipts.groupBy(
        period_start("receipt_date").alias("receipt_month"), payer_class("receipt_type").alias("receipt_type")
    ).agg(
        F.count(F.lit(1)).alias("new_receipts"),
        F.sum(F.col("number_of_treatments").cast("bigint")).alias("treatments_prescribed"),
    )


def invoice_lifecycle(invoices: DataFrame) -> DataFrame:
    """Per invoice month and recipient type: invoices, days to due date, payments and reminders.

    Reversals are left out; they are bookkeeping, not bills. Averages are one
    division of an exact integer sum, so they are the same on every engine.
    """
    bills = invoices.where(F.col("cancellation_invoice_number").isNull())
    to_due = days_between("invoice_date", "due_date").cast("bigint")
    to_payment = days_between("invoice_date", "receipt_date").cast("bigint")
    return bills.groupBy(period_start("invoice_date").alias("invoice_month"), "invoice_recipient_type").agg(
        F.count(F.lit(1)).alias("invoices"),
        safe_ratio(F.sum(to_due), F.count(to_due)).alias("average_days_to_due"),
        F.count(F.col("receipt_date")).alias("paid_invoices"),
        safe_ratio(F.sum(to_payment), F.count(to_payment)).alias("average_days_to_payment"),
        F.count(F.col("first_dunning_date")).alias("reminded_invoices"),
    )


def receipt_billing_reconciliation(receipts: DataFrame, appointments: DataFrame, invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Value of the treatments given on each prescription against what valid invoices bill for it.

    An invoice is valid if it neither reverses another nor was reversed.
    Repeated copies of a line count once, and so does a line whose number
    several invoices carry. Lines are summed up per prescription and number
    before they meet the invoices.
    """
    reversed_numbers = invoices.select(F.col("cancellation_invoice_number").alias("invoice_number")).where("invoice_number IS NOT NULL")
    numbers = invoices.where("cancellation_invoice_number IS NULL AND invoice_number != ''").select("invoice_number").distinct()
    valid = numbers.join(reversed_numbers, "invoice_number", "left_anti")
    kept = ["receipt_id", "invoice_number", "total_gross"]
    once = lines.where("invoice_number != ''").select(*kept, row_digest(lines.columns).alias("digest")).distinct()
    per_number = once.groupBy("receipt_id", "invoice_number").agg(F.count(F.lit(1)).alias("lines"), F.sum("total_gross").alias("gross"))
    billed = per_number.join(valid, "invoice_number", "left_semi").groupBy("receipt_id").agg(F.sum("lines").alias("lines"), F.sum("gross").alias("billed"))
    performed = not_cancelled(appointments).groupBy("receipt_id").agg(F.sum("gross_value").alias("performed"))
    nothing = F.lit(0).cast("decimal(20,4)")
    return (
        receipts.select("receipt_id", "invoice_number")
        .join(performed, "receipt_id", "left")
        .join(billed, "receipt_id", "left")
        .select(
            "receipt_id",
            "invoice_number",
            F.coalesce("performed", nothing).alias("performed_gross"),
            F.coalesce("lines", F.lit(0)).alias("billed_lines"),
            F.coalesce(F.col("billed").cast("decimal(20,4)"), nothing).alias("billed_gross"),
        )
        .withColumn("difference", F.col("performed_gross") - F.col("billed_gross"))
    )
