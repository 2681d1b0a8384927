, kept AS (
    SELECT CAST(date_trunc('month', appointment_date) AS DATE) AS m, appointment_gross_value AS v
    FROM fct_receipts_to_appointments
    WHERE NOT is_cancelled
      AND appointment_date >= CAST(date_trunc('month', current_date) - INTERVAL 3 MONTH AS DATE)
      AND day(appointment_date) <= day(current_date)
), summed AS (
    SELECT
        SUM(CASE WHEN m = CAST(date_trunc('month', current_date) - INTERVAL 2 MONTH AS DATE) THEN v END) AS cur,
        SUM(CASE WHEN m = CAST(date_trunc('month', current_date) - INTERVAL 3 MONTH AS DATE) THEN v END) AS prev
    FROM kept
)
SELECT CAST(cur AS DECIMAL(20, 4)) AS gross_value_current_month,
       ROUND(CAST(cur AS DOUBLE) * 100 / NULLIF(CAST(prev AS DOUBLE), 0)) / 100 - 1 AS compared_to_previous_month
FROM summed
