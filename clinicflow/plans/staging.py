"""Staging: raw rows cleaned, typed and given English names.

Each model is one row-preserving projection: no filter, no dedup, no shuffle.
Serial dates are decoded, exact blanks become NULL, 0/1 integers become
booleans and amounts become decimal(10,4) (an amount that does not fit fails
the job instead of turning into NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions import (
    COUNTRY_CODES,
    age_in_year,
    blank_to_null,
    dunning_dates,
    map_codes,
    serial_date,
    serial_date_floor,
    serial_date_nonzero,
    to_flag,
    to_money,
)


def stg_appointments(raw: DataFrame) -> DataFrame:
    """One row per booked session: date (NULL when implausible), employee, flags, values."""
    return raw.select(
        F.col("Nr").alias("appointment_id"),
        F.col("REZ_Nr").alias("receipt_id"),
        serial_date_floor("Datum").alias("appointment_date"),
        F.col("MIT_Kurzname").alias("employee_short"),
        F.col("Kennzeichen").alias("appointment_type"),
        to_flag("Ausgefallen").alias("is_cancelled"),
        to_flag("Multi").alias("is_multi"),
        blank_to_null("Begruendung").alias("comment"),
        serial_date("ChangeDate").alias("updated_at"),
        to_money("Brutto").alias("gross_value"),
        to_money("Zuzahlung").alias("supplementary_value"),
    )


def stg_employees(raw: DataFrame) -> DataFrame:
    """One row per staff member: code, names, sex, whether they left."""
    return raw.select(
        F.col("Nr").alias("employee_id"),
        F.col("Kurzname").alias("employee_short"),
        F.col("Name").alias("employee_name"),
        F.col("Nachname").alias("employee_lastname"),
        blank_to_null("Vorname").alias("employee_firstname"),
        blank_to_null("Geschlecht").alias("employee_sex"),
        to_flag("Ausgeschieden").alias("employee_dismissed"),
        serial_date("ChangeDate").alias("updated_at"),
    )


def stg_receipts(raw: DataFrame) -> DataFrame:
    """One row per prescription: counters, amounts, co-payment status, insurer."""
    return raw.select(
        F.col("Nr").alias("receipt_id"),
        blank_to_null("REC_Nummer").alias("invoice_number"),
        to_flag("Euro").alias("is_euro"),
        F.col("Art").alias("receipt_type"),
        serial_date("Datum").alias("receipt_date"),
        F.col("Soll").alias("number_of_treatments"),
        F.col("Termine").alias("number_of_appointments"),
        F.col("Ausgefallen").alias("number_of_cancellations"),
        F.col("Verordnung").alias("prescription_number"),
        serial_date("Behandlungsbeginn").alias("treatment_start"),
        to_flag("Hausbesuch").alias("is_house_call"),
        to_flag("Heim").alias("is_retirement_home"),
        F.col("Bericht").alias("report"),
        to_flag("Gruppentherapie").alias("is_group_therapy"),
        to_money("Kilometer").alias("kilometers"),
        to_money("Brutto").alias("gross_amount"),
        to_money("Zuzahlung").alias("supplementary_payment"),
        to_money("Pauschale").alias("flat_rate"),
        to_money("Netto").alias("net_amount"),
        to_money("MwSt").alias("vat"),
        to_money("Ausfall").alias("cancellation"),
        F.col("ZUZ_Status").alias("supplementary_payment_status"),
        serial_date("ZUZ_Datum").alias("supplementary_payment_date"),
        F.col("ZUZ_MIT_Kurzname").alias("supplementary_payment_employee_short"),
        F.col("ZUZ_Betrag").alias("supplementary_payment_amount"),
        F.col("ZUZ_Mahnung").alias("supplementary_payment_reminder"),
        F.col("Eigenanteil").alias("own_share"),
        F.col("MIT_Kurzname").alias("employee_short"),
        blank_to_null("KAS_IK").alias("insurance_ik"),
        blank_to_null("KAS_Name").alias("insurance_name"),
        serial_date("ChangeDate").alias("updated_at"),
    )


def stg_invoices(raw: DataFrame) -> DataFrame:
    """One row per invoice, reversal or draft: dates, reminders, recipient, amounts."""
    first, second, third = dunning_dates("Mahndatum_1", "Mahndatum_2", "Mahndatum_3")
    return raw.select(
        F.col("Id").alias("invoice_id"),
        F.col("Nummer").alias("invoice_number"),
        blank_to_null("StornoNummer").alias("cancellation_invoice_number"),
        to_flag("Nachberechnung").alias("subsequent_billing"),
        F.col("REZ_Nr").alias("receipt_id"),
        F.col("SEN_Nr").alias("delivery_id"),
        serial_date("Datum").alias("invoice_date"),
        serial_date("Von").alias("invoice_valid_from"),
        serial_date("Bis").alias("invoice_valid_to"),
        serial_date("Faelligkeitsdatum").alias("due_date"),
        first.alias("first_dunning_date"),
        second.alias("second_dunning_date"),
        third.alias("third_dunning_date"),
        serial_date_nonzero("Eingangsdatum").alias("receipt_date"),
        serial_date_nonzero("ChangeDate").alias("updated_at_date"),
        F.col("EMP_Nr").alias("recipient_id"),
        F.col("Art").alias("invoice_recipient_type"),
        blank_to_null("KAS_IK").alias("ik_number"),
        F.col("Name").alias("recipient_name"),
        map_codes("Land", COUNTRY_CODES).alias("recipient_country_code"),
        F.col("PLZ").alias("recipient_postal_code"),
        F.col("Ort").alias("recipient_city"),
        F.col("Zustand").alias("invoice_status"),
        to_flag("Versendet", default=False).alias("sent"),
        to_money("Betrag").alias("total_gross"),
        to_money("MwSt").alias("total_vat"),
        to_money("Teilzahlung", zero_is_null=True).alias("partial_payment"),
        to_money("Kuerzung").alias("deduction"),
    )


def stg_invoice_line_items(raw: DataFrame) -> DataFrame:
    """One row per service line, with the patient's age in the prescription year."""
    return raw.select(
        F.col("Nr").alias("invoice_line_item_id"),
        F.col("REC_Nummer").alias("invoice_number"),
        F.col("REZ_Nr").alias("receipt_id"),
        F.col("PAT_Name").alias("patient_name"),
        F.col("PAT_Geburtsjahr").alias("patient_year_of_birth"),
        age_in_year("REZ_Datum", "PAT_Geburtsjahr").alias("patient_age"),
        blank_to_null("PAT_Status").alias("patient_status"),
        serial_date("Von").alias("receipt_from"),
        serial_date("Bis").alias("receipt_to"),
        F.col("Text").alias("text"),
        blank_to_null("Abrechnungscode").alias("billing_code"),
        serial_date("REZ_Datum").alias("invoice_date"),
        blank_to_null("KAS_IK").alias("ik_number"),
        blank_to_null("KAS_Name").alias("insurance_name"),
        F.col("TAR_Name").alias("tariff_name"),
        blank_to_null("DIA_Diagnose").alias("diagnosis"),
        to_flag("Arbeitsunfall").alias("work_accident"),
        to_money("Faktor").alias("Faktor"),
        F.col("Anzahl").alias("number_of_line_items"),
        to_money("Brutto").alias("total_gross"),
        to_money("Zuzahlung").alias("supplement"),
        to_money("Netto").alias("total_net"),
        to_money("Eigenanteil").alias("own_share"),
        to_money("Pauschale").alias("flat_rate"),
    )


STAGING_MODELS = {
    "stg_appointments": ("raw_appointments", stg_appointments),
    "stg_employees": ("raw_employees", stg_employees),
    "stg_receipts": ("raw_receipts", stg_receipts),
    "stg_invoices": ("raw_invoices", stg_invoices),
    "stg_invoice_line_items": ("raw_invoice_line_items", stg_invoice_line_items),
}
