SELECT receipt_id, receipt_date, receipt_type,
       MIN(appointment_date) AS first_appointment_date,
       CAST(date_diff('day', receipt_date, MIN(appointment_date)) AS INTEGER) AS days_to_first_appointment
FROM fct_receipts_to_appointments
WHERE NOT is_cancelled AND appointment_date IS NOT NULL
GROUP BY 1, 2, 3
