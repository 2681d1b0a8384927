SELECT CAST(date_trunc('month', appointment_date) AS DATE) AS appointment_month,
       appointment_employee_short,
       COUNT(appointment_id) AS cancelled_appointments
FROM fct_receipts_to_appointments
WHERE is_cancelled
GROUP BY 1, 2
