SELECT CAST(date_trunc('month', appointment_date) AS DATE) AS appointment_month,
       COUNT(*) AS appointments,
       COUNT(CASE WHEN is_house_call THEN 1 END) AS house_call_appointments,
       CAST(COUNT(CASE WHEN is_house_call THEN 1 END) AS DOUBLE) / COUNT(*) AS share
FROM fct_receipts_to_appointments
WHERE NOT is_cancelled AND appointment_date IS NOT NULL
GROUP BY 1
