SELECT appointment_employee_short,
       COUNT(*) AS appointments,
       COUNT(CASE WHEN is_cancelled THEN 1 END) AS cancelled,
       CAST(COUNT(CASE WHEN is_cancelled THEN 1 END) AS DOUBLE) / COUNT(*) AS cancellation_rate
FROM fct_receipts_to_appointments
WHERE appointment_id IS NOT NULL AND is_cancelled IS NOT NULL
GROUP BY 1
