SELECT CAST(date_trunc('month', appointment_date) AS DATE) AS appointment_month,
       appointment_employee_short,
       COUNT(*) AS open_appointments,
       CAST(SUM(appointment_gross_value) AS DECIMAL(20, 4)) AS open_gross_value
FROM fct_receipts_to_appointments
WHERE invoice_number IS NULL AND appointment_id IS NOT NULL
GROUP BY 1, 2
