SELECT CAST(DATE_TRUNC('month', appointment_date) AS DATE) AS appointment_month,
       NULLIF(TRIM(LOWER(comment), E' \t\n\r'), '') AS reason,
       COUNT(*) AS cancelled_appointments, SUM(gross_value) AS lost_gross_value
FROM stg_appointments
WHERE is_cancelled
GROUP BY 1, 2
