, counted AS (
    SELECT CAST(date_trunc('month', appointment_date) AS DATE) AS appointment_month,
           CASE receipt_type WHEN 'P' THEN 'PKV' WHEN 'K' THEN 'GKV' WHEN 'Z' THEN 'Sonstige' ELSE 'unknown' END
               AS receipt_type,
           COUNT(appointment_id) AS appointments
    FROM fct_receipts_to_appointments
    WHERE NOT is_cancelled
    GROUP BY 1, 2
)
SELECT appointment_month, receipt_type, appointments,
       CAST(appointments AS DOUBLE) / NULLIF(SUM(appointments) OVER (PARTITION BY appointment_month), 0) AS share
FROM counted
