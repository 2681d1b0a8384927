SELECT CAST(SUM(appointment_gross_value) AS DECIMAL(20, 4)) AS open_gross_value
FROM fct_receipts_to_appointments
WHERE invoice_number IS NULL AND year(appointment_date) = year(current_date)
