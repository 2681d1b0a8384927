"""Patient counts. A patient is identified by the pseudonymized name and birth
date of the prescription an appointment belongs to; neither is ever read in
clear text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions import period_start, pseudonymize, pseudonymize_number, serial_date
from clinicflow.operators import connected_components, not_cancelled
from clinicflow.sources.checkpoints import saved


def _treated(raw_receipts: DataFrame, appointments: DataFrame) -> DataFrame:
    """Held, dated appointments of known prescriptions, with the patient's pseudonym pair."""
    patients = raw_receipts.select(
        F.col("Nr").alias("receipt_id"),
        F.struct(F.col("PAT_Name").alias("name"), F.col("PAT_Geburtsdatum").alias("birth_date")).alias("patient"),
    )
    held = not_cancelled(appointments).where(F.col("appointment_date").isNotNull())
    return held.join(patients, "receipt_id", "inner")


def patients_by_employee_year(raw_receipts: DataFrame, appointments: DataFrame) -> DataFrame:
    """Distinct patients and held appointments per therapist and calendar year (exact)."""
    treated = _treated(raw_receipts, appointments)
    return treated.groupBy("employee_short", F.year("appointment_date").alias("appointment_year")).agg(
        F.count_distinct("patient").alias("patients"), F.count(F.lit(1)).alias("appointments")
    )


def approx_distinct_patients_by_month(raw_receipts: DataFrame, appointments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per month from a mergeable HyperLogLog++ sketch.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps the
    estimate well inside a few percent of the exact count.
    """
    treated = _treated(raw_receipts, appointments)
    return treated.groupBy(period_start("appointment_date").alias("appointment_month")).agg(
        F.approx_count_distinct("patient", rsd).alias("patients")
    )


def dim_patients(raw_receipts: DataFrame, appointments: DataFrame) -> DataFrame:
    """One row per patient: prescriptions, held appointments, therapists, value and treatment dates.

    Appointments are first summed up per prescription and therapist, so that
    few rows meet the prescriptions, however often one of them was treated.
    Blank and missing therapist codes are not counted.
    """
    patient = ["PAT_Name", "PAT_Geburtsdatum"]
    receipts = raw_receipts.select("Nr", *patient, serial_date("Datum").alias("receipt_date"))
    treated = (
        not_cancelled(appointments)
        .groupBy(F.col("receipt_id").alias("Nr"), F.nullif("employee_short", F.lit("")).alias("employee"))
        .agg(
            F.count(F.lit(1)).alias("held"),
            F.min("appointment_date").alias("first"),
            F.max("appointment_date").alias("last"),
            F.sum("gross_value").alias("gross"),
        )
    )
    written = receipts.withColumn("receipts", F.lit(1))
    both = written.unionByName(receipts.select("Nr", *patient).join(treated, "Nr"), allowMissingColumns=True)
    return both.groupBy(F.col("PAT_Name").alias("patient_name"), F.col("PAT_Geburtsdatum").alias("patient_birth_date")).agg(
        F.count("receipts").alias("receipts"),
        F.min("receipt_date").alias("first_receipt_date"),
        F.max("receipt_date").alias("last_receipt_date"),
        F.coalesce(F.sum("held"), F.lit(0)).alias("held_appointments"),
        F.count_distinct("employee").alias("employees"),
        F.min("first").alias("first_appointment_date"),
        F.max("last").alias("last_appointment_date"),
        F.sum("gross").cast("decimal(20,4)").alias("gross_value"),
    )


def patient_retention_by_cohort(raw_receipts: DataFrame, appointments: DataFrame) -> DataFrame:
    """Of the patients first treated in a month, the share treated again in each later month.

    Windows only run over a patient's distinct months and over a cohort's
    months, both bounded by the calendar.
    """
    month = period_start("appointment_date").alias("month")
    visits = appointments.select("receipt_id", "is_cancelled", "appointment_date", month).dropDuplicates(["receipt_id", "is_cancelled", "month"])
    active = _treated(raw_receipts, visits).select("patient", "month").distinct()
    cohort = F.min("month").over(Window.partitionBy("patient")).alias("cohort_month")
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counted = active.select("month", cohort).groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_patients"))
    # Every patient of a cohort is active in its first month.
    patients = F.max("active_patients").over(Window.partitionBy("cohort_month"))
    return counted.select(
        "cohort_month",
        "months_since",
        patients.alias("cohort_patients"),
        "active_patients",
        (F.col("active_patients") / patients).alias("retention"),
    )


SKETCH_SIZE = 14  # logarithm of a sketch's registers; estimates scatter by 0.8 %
ACTIVE_MONTHS = 12


def patient_sketches(raw_receipts: DataFrame, appointments: DataFrame) -> DataFrame:
    """One mergeable sketch of the patients treated, per month and therapist.

    Sketches of any months and therapists can be merged, and each patient then
    counts once. They hold hashes of the pseudonyms, nothing else.
    """
    month = period_start("appointment_date").alias("month")
    patient = F.concat_ws(" ", F.coalesce("patient.name", F.lit("-")), F.coalesce("patient.birth_date", F.lit("-")))
    seen = _treated(raw_receipts, appointments).select(month, "employee_short", patient.alias("patient"))
    return seen.groupBy("month", "employee_short").agg(F.hll_sketch_agg("patient", F.lit(SKETCH_SIZE)).alias("patients"))


def patients_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Approximate number of distinct patients treated in the months from ``first`` to ``last``."""
    within = sketches.where(F.col("month").between(F.trunc(F.lit(first), "month"), F.lit(last)))
    return within.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("patients")), F.lit(0)).alias("patients"))


def active_patients_by_employee(sketches: DataFrame) -> DataFrame:
    """Approximate patients of the past twelve months, for each month, per therapist and for the whole practice.

    Each month's sketches count for that month and the eleven after it, up to
    the last month with an appointment.
    """
    last = sketches.agg(F.max("month")).first()[0]
    months = F.sequence("month", F.least(F.add_months("month", ACTIVE_MONTHS - 1), F.lit(last)), F.expr("INTERVAL 1 MONTH"))
    periods = sketches.withColumn("period_end", F.explode(months))
    patients = F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients")
    single = periods.groupBy("period_end", "employee_short").agg(patients)
    whole = periods.groupBy("period_end").agg(patients)
    return single.select("period_end", F.lit(False).alias("is_total"), "employee_short", "patients").unionByName(
        whole.select("period_end", F.lit(True).alias("is_total"), F.lit(None).cast("string").alias("employee_short"), "patients")
    )


MAX_GAP_DAYS = 180


def treatment_episodes(raw_receipts: DataFrame, appointments: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """A patient's held appointments across prescriptions, split where treatment paused for longer than ``max_gap_days``.

    Pauses are found between a patient's distinct treatment days, whose number
    the calendar bounds. Blank and missing therapist codes are not counted.
    """
    day = F.col("appointment_date").alias("day")
    treated = _treated(raw_receipts, appointments)
    visits = treated.groupBy("patient", day, "receipt_id", F.nullif("employee_short", F.lit("")).alias("employee")).agg(
        F.count(F.lit(1)).alias("appointments"), F.sum("gross_value").alias("gross")
    )
    in_order = Window.partitionBy("patient").orderBy("day")
    days = treated.select("patient", day).distinct().withColumn("pause", F.datediff("day", F.lag("day").over(in_order)))
    begins = F.coalesce(F.col("pause") > max_gap_days, F.lit(True))
    numbered = days.select("patient", "day", F.when(begins, F.col("pause")).alias("pause"), F.sum(begins.cast("int")).over(in_order).cast("int").alias("episode"))
    return (
        visits.join(numbered, ["patient", "day"])
        .groupBy("patient", "episode")
        .agg(
            F.min("day").alias("first_appointment_date"),
            F.max("day").alias("last_appointment_date"),
            F.max("pause").alias("pause_days"),
            F.sum("appointments").alias("appointments"),
            F.count_distinct("receipt_id").alias("receipts"),
            F.count_distinct("employee").alias("employees"),
            F.sum("gross").cast("decimal(20,4)").alias("gross_value"),
        )
        .select(F.col("patient.name").alias("patient_name"), F.col("patient.birth_date").alias("patient_birth_date"), "*")
        .drop("patient")
    )


def patient_identities(receipts: DataFrame) -> DataFrame:
    """One row per masked identity, with a ``person_id`` common to those that are the same patient.

    Takes unmasked prescriptions. Identities with the same birth date are
    linked by the same name, whatever its case, spacing and punctuation, or by
    the same insurance number. Names, numbers and dates are hashed in the
    projection that reads them. ``person_id`` is the person's smallest
    prescription number.
    """
    words = F.concat_ws(" ", F.regexp_extract_all(F.lower("PAT_Name"), F.lit(r"([\p{L}\p{Nd}]+)")))
    number = F.lower(F.regexp_replace("PAT_Versichertennummer", r"(?U)\s+", ""))
    born = F.col("PAT_Geburtsdatum") != 0

    def link(kind: str, value: Column) -> Column:
        return F.when(born & (value != ""), F.sha2(F.concat_ws(" ", F.lit(kind), F.col("PAT_Geburtsdatum").cast("string"), value), 256))

    hashed = receipts.select(
        "Nr",
        pseudonymize("PAT_Name").alias("patient_name"),
        pseudonymize_number("PAT_Geburtsdatum").alias("patient_birth_date"),
        pseudonymize("PAT_Versichertennummer").alias("patient_insurance_number"),
        F.array(link("name", words), link("number", number)).alias("links"),
    )
    identity = ["patient_name", "patient_birth_date", "patient_insurance_number"]
    known = saved(hashed.groupBy(*identity).agg(F.count(F.lit(1)).alias("receipts"), F.min("Nr").alias("first"), F.first("links").alias("links")))
    linked = saved(known.select("first", F.explode("links").alias("link")).dropna())
    centres = saved(linked.groupBy("link").agg(F.min("first").alias("centre")))
    persons = connected_components(linked.join(centres, "link").select(F.col("first").alias("a"), F.col("centre").alias("b")))
    named = persons.select(F.col("a").alias("first"), F.col("b").alias("person"))
    return known.join(named, "first", "left").select(*identity, "receipts", F.coalesce("person", "first").alias("person_id"))
