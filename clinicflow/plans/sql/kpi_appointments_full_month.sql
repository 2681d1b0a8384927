, kept AS (
    SELECT CAST(date_trunc('month', appointment_date) AS DATE) AS m, appointment_id
    FROM fct_receipts_to_appointments
    WHERE NOT is_cancelled
      AND appointment_date >= CAST(date_trunc('month', current_date) - INTERVAL 3 MONTH AS DATE)
), counted AS (
    SELECT
        COUNT(CASE WHEN m = CAST(date_trunc('month', current_date) - INTERVAL 2 MONTH AS DATE) THEN appointment_id END) AS cur,
        COUNT(CASE WHEN m = CAST(date_trunc('month', current_date) - INTERVAL 3 MONTH AS DATE) THEN appointment_id END) AS prev
    FROM kept
)
SELECT cur AS number_of_appointments_current_month,
       ROUND(CAST(cur AS DOUBLE) * 100 / NULLIF(CAST(prev AS DOUBLE), 0)) / 100 - 1 AS compared_to_previous_month
FROM counted
