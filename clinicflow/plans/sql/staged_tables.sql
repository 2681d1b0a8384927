-- Staged tables and core tables of a practice snapshot, for DuckDB.
-- Views src_appointments, src_receipts, src_invoices, src_invoice_lines and
-- src_employees must exist. Pseudonymized columns are left out (DuckDB has
-- no SHA-512); everything else follows the staging rules.
WITH
stg_appointments AS (
    SELECT
        Nr AS appointment_id,
        REZ_Nr AS receipt_id,
        CASE WHEN Datum >= 70000 THEN DATE '1801-01-01' + CAST(Datum AS INTEGER) END AS appointment_date,
        MIT_Kurzname AS employee_short,
        Kennzeichen AS appointment_type,
        (Ausgefallen <> 0) AS is_cancelled,
        (Multi <> 0) AS is_multi,
        NULLIF(Begruendung, '') AS comment,
        DATE '1801-01-01' + CAST(ChangeDate AS INTEGER) AS updated_at,
        CAST(Brutto AS DECIMAL(10, 4)) AS gross_value,
        CAST(Zuzahlung AS DECIMAL(10, 4)) AS supplementary_value
    FROM src_appointments
),
stg_employees AS (
    SELECT
        Nr AS employee_id,
        Kurzname AS employee_short,
        Name AS employee_name,
        Nachname AS employee_lastname,
        NULLIF(Vorname, '') AS employee_firstname,
        NULLIF(Geschlecht, '') AS employee_sex,
        (Ausgeschieden <> 0) AS employee_dismissed,
        DATE '1801-01-01' + CAST(ChangeDate AS INTEGER) AS updated_at
    FROM src_employees
),
stg_receipts AS (
    SELECT
        Nr AS receipt_id,
        NULLIF(REC_Nummer, '') AS invoice_number,
        (Euro <> 0) AS is_euro,
        Art AS receipt_type,
        DATE '1801-01-01' + CAST(Datum AS INTEGER) AS receipt_date,
        Soll AS number_of_treatments,
        Termine AS number_of_appointments,
        Ausgefallen AS number_of_cancellations,
        Verordnung AS prescription_number,
        DATE '1801-01-01' + CAST(Behandlungsbeginn AS INTEGER) AS treatment_start,
        (Hausbesuch <> 0) AS is_house_call,
        (Heim <> 0) AS is_retirement_home,
        Bericht AS report,
        (Gruppentherapie <> 0) AS is_group_therapy,
        CAST(Kilometer AS DECIMAL(10, 4)) AS kilometers,
        CAST(Brutto AS DECIMAL(10, 4)) AS gross_amount,
        CAST(Zuzahlung AS DECIMAL(10, 4)) AS supplementary_payment,
        CAST(Pauschale AS DECIMAL(10, 4)) AS flat_rate,
        CAST(Netto AS DECIMAL(10, 4)) AS net_amount,
        CAST(MwSt AS DECIMAL(10, 4)) AS vat,
        CAST(Ausfall AS DECIMAL(10, 4)) AS cancellation,
        ZUZ_Status AS supplementary_payment_status,
        DATE '1801-01-01' + CAST(ZUZ_Datum AS INTEGER) AS supplementary_payment_date,
        ZUZ_MIT_Kurzname AS supplementary_payment_employee_short,
        ZUZ_Betrag AS supplementary_payment_amount,
        ZUZ_Mahnung AS supplementary_payment_reminder,
        Eigenanteil AS own_share,
        MIT_Kurzname AS employee_short,
        NULLIF(KAS_IK, '') AS insurance_ik,
        NULLIF(KAS_Name, '') AS insurance_name,
        DATE '1801-01-01' + CAST(ChangeDate AS INTEGER) AS updated_at
    FROM src_receipts
),
stg_invoices AS (
    SELECT
        Id AS invoice_id,
        Nummer AS invoice_number,
        NULLIF(StornoNummer, '') AS cancellation_invoice_number,
        (Nachberechnung <> 0) AS subsequent_billing,
        REZ_Nr AS receipt_id,
        SEN_Nr AS delivery_id,
        DATE '1801-01-01' + CAST(Datum AS INTEGER) AS invoice_date,
        DATE '1801-01-01' + CAST(Von AS INTEGER) AS invoice_valid_from,
        DATE '1801-01-01' + CAST(Bis AS INTEGER) AS invoice_valid_to,
        DATE '1801-01-01' + CAST(Faelligkeitsdatum AS INTEGER) AS due_date,
        COALESCE(m1, m2, m3) AS first_dunning_date,
        NULLIF(COALESCE(m2, m3), COALESCE(m1, m2, m3)) AS second_dunning_date,
        NULLIF(m3, NULLIF(COALESCE(m2, m3), COALESCE(m1, m2, m3))) AS third_dunning_date,
        DATE '1801-01-01' + CAST(NULLIF(Eingangsdatum, 0) AS INTEGER) AS receipt_date,
        DATE '1801-01-01' + CAST(NULLIF(ChangeDate, 0) AS INTEGER) AS updated_at_date,
        EMP_Nr AS recipient_id,
        Art AS invoice_recipient_type,
        NULLIF(KAS_IK, '') AS ik_number,
        Name AS recipient_name,
        CASE WHEN Land = 'D' THEN 'DE' ELSE 'unknown' END AS recipient_country_code,
        PLZ AS recipient_postal_code,
        Ort AS recipient_city,
        Zustand AS invoice_status,
        COALESCE(Versendet <> 0, FALSE) AS sent,
        CAST(Betrag AS DECIMAL(10, 4)) AS total_gross,
        CAST(MwSt AS DECIMAL(10, 4)) AS total_vat,
        CAST(NULLIF(Teilzahlung, 0) AS DECIMAL(10, 4)) AS partial_payment,
        CAST(Kuerzung AS DECIMAL(10, 4)) AS deduction
    FROM (
        SELECT *,
            DATE '1801-01-01' + CAST(NULLIF(Mahndatum_1, 0) AS INTEGER) AS m1,
            DATE '1801-01-01' + CAST(NULLIF(Mahndatum_2, 0) AS INTEGER) AS m2,
            DATE '1801-01-01' + CAST(NULLIF(Mahndatum_3, 0) AS INTEGER) AS m3
        FROM src_invoices
    )
),
stg_invoice_line_items AS (
    SELECT
        Nr AS invoice_line_item_id,
        REC_Nummer AS invoice_number,
        REZ_Nr AS receipt_id,
        CAST(year(DATE '1801-01-01' + CAST(PAT_Geburtsdatum AS INTEGER)) AS INTEGER) AS patient_year_of_birth,
        CAST(year(DATE '1801-01-01' + CAST(REZ_Datum AS INTEGER))
             - year(DATE '1801-01-01' + CAST(PAT_Geburtsdatum AS INTEGER)) AS INTEGER) AS patient_age,
        NULLIF(PAT_Status, '') AS patient_status,
        DATE '1801-01-01' + CAST(Von AS INTEGER) AS receipt_from,
        DATE '1801-01-01' + CAST(Bis AS INTEGER) AS receipt_to,
        Text AS text,
        NULLIF(Abrechnungscode, '') AS billing_code,
        DATE '1801-01-01' + CAST(REZ_Datum AS INTEGER) AS invoice_date,
        NULLIF(KAS_IK, '') AS ik_number,
        NULLIF(KAS_Name, '') AS insurance_name,
        TAR_Name AS tariff_name,
        NULLIF(DIA_Diagnose, '') AS diagnosis,
        (Arbeitsunfall <> 0) AS work_accident,
        CAST(Faktor AS DECIMAL(10, 4)) AS Faktor,
        Anzahl AS number_of_line_items,
        CAST(Brutto AS DECIMAL(10, 4)) AS total_gross,
        CAST(Zuzahlung AS DECIMAL(10, 4)) AS supplement,
        CAST(Netto AS DECIMAL(10, 4)) AS total_net,
        CAST(Eigenanteil AS DECIMAL(10, 4)) AS own_share,
        CAST(Pauschale AS DECIMAL(10, 4)) AS flat_rate
    FROM src_invoice_lines
),
fct_receipts_to_appointments AS (
    SELECT
        r.receipt_id,
        a.appointment_id,
        r.invoice_number,
        r.receipt_date,
        a.appointment_date,
        NULLIF(r.employee_short, '') AS receipt_employee_short,
        NULLIF(a.employee_short, '') AS appointment_employee_short,
        r.insurance_name,
        r.receipt_type,
        r.number_of_treatments,
        r.number_of_appointments,
        r.number_of_cancellations,
        CASE WHEN r.invoice_number IS NOT NULL AND r.number_of_appointments < r.number_of_treatments
             THEN TRUE ELSE FALSE END AS is_receipt_incomplete,
        a.appointment_type,
        a.is_cancelled,
        r.is_house_call,
        r.is_retirement_home,
        a.gross_value AS appointment_gross_value,
        a.supplementary_value AS appointment_supplementary_value,
        r.gross_amount AS receipt_gross_value,
        r.net_amount AS receipt_net_value,
        r.supplementary_payment AS receipt_supplementary_value,
        r.flat_rate AS receipt_flat_rate
    FROM stg_receipts r
    LEFT JOIN stg_appointments a ON r.receipt_id = a.receipt_id
),
dim_spans AS (
    SELECT
        receipt_id,
        appointment_employee_short,
        number_of_treatments,
        number_of_appointments,
        COUNT(appointment_date) AS appointment_count,
        MIN(appointment_date) AS first_appointment_date,
        MAX(appointment_date) AS last_appointment_date,
        CAST(date_diff('day', MIN(appointment_date), MAX(appointment_date)) AS INTEGER)
            AS days_between_first_and_last_appointment
    FROM fct_receipts_to_appointments
    WHERE appointment_employee_short IS NOT NULL AND NOT is_cancelled
    GROUP BY receipt_id, appointment_employee_short, number_of_treatments, number_of_appointments
),
dim_receipts AS (
    -- span / count rounded half up (away from zero) to four places, in exact integer arithmetic
    SELECT
        *,
        CAST(CASE WHEN appointment_count <> 0 THEN
            CAST(sign(days_between_first_and_last_appointment) * sign(appointment_count)
                 * ((20000 * abs(days_between_first_and_last_appointment) + abs(appointment_count))
                    // (2 * abs(appointment_count))) AS DECIMAL(18, 0)) * 0.0001
        END AS DECIMAL(7, 4)) AS average_days_between_appointments
    FROM dim_spans
)
