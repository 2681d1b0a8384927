, held AS (
    SELECT CAST(date_trunc('month', appointment_date) AS DATE) AS appointment_month,
           appointment_employee_short,
           CASE receipt_type WHEN 'P' THEN 'PKV' WHEN 'K' THEN 'GKV' WHEN 'Z' THEN 'Sonstige' ELSE 'unknown' END
               AS payer,
           receipt_id, appointment_gross_value
    FROM fct_receipts_to_appointments
    WHERE NOT is_cancelled
)
SELECT CASE GROUPING(appointment_month, appointment_employee_short, payer)
           WHEN 0 THEN 'month+employee+payer' WHEN 1 THEN 'month+employee' WHEN 2 THEN 'month+payer' WHEN 3 THEN 'month'
           WHEN 4 THEN 'employee+payer' WHEN 5 THEN 'employee' WHEN 6 THEN 'payer' ELSE 'total' END AS level,
       appointment_month, appointment_employee_short, payer AS receipt_type,
       COUNT(*) AS number_of_appointments,
       COUNT(DISTINCT receipt_id) AS receipts,
       CAST(SUM(appointment_gross_value) AS DECIMAL(20, 4)) AS gross_value
FROM held
GROUP BY CUBE (appointment_month, appointment_employee_short, payer)
HAVING COUNT(*) > 0
