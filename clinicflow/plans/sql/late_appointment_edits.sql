SELECT CAST(date_trunc('month', appointment_date) AS DATE) AS appointment_month,
       COUNT(*) AS appointments,
       COUNT(CASE WHEN date_diff('day', appointment_date, updated_at) > 30 THEN 1 END) AS late_edits,
       CAST(COUNT(CASE WHEN date_diff('day', appointment_date, updated_at) > 30 THEN 1 END) AS DOUBLE) / COUNT(*)
           AS late_edit_share
FROM stg_appointments
WHERE appointment_date IS NOT NULL
GROUP BY 1
