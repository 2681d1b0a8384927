SELECT COUNT(DISTINCT receipt_id) AS number_of_new_receipts,
       CAST(SUM(appointment_gross_value) AS DECIMAL(20, 4)) AS gross_value_of_new_receipts
FROM fct_receipts_to_appointments
WHERE NOT is_cancelled
  AND receipt_date >= CAST(date_trunc('month', current_date) - INTERVAL 3 MONTH AS DATE)
