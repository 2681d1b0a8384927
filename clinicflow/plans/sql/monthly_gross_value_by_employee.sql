SELECT CAST(date_trunc('month', appointment_date) AS DATE) AS appointment_month,
       appointment_employee_short,
       CAST(SUM(appointment_gross_value) AS DECIMAL(20, 4)) AS appointment_gross_value
FROM fct_receipts_to_appointments
WHERE NOT is_cancelled
GROUP BY 1, 2
