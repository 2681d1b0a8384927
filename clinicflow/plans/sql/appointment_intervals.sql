, held AS (
    SELECT appointment_id, receipt_id, appointment_date, appointment_employee_short,
           LAG(appointment_date) OVER (PARTITION BY receipt_id ORDER BY appointment_date, appointment_id)
               AS previous_appointment_date
    FROM fct_receipts_to_appointments
    WHERE NOT is_cancelled AND appointment_date IS NOT NULL
)
SELECT *, CAST(date_diff('day', previous_appointment_date, appointment_date) AS INTEGER) AS days_since_previous
FROM held
