, monthly AS (
    SELECT CAST(date_trunc('month', appointment_date) AS DATE) AS appointment_month,
           SUM(appointment_gross_value) AS gross_value
    FROM fct_receipts_to_appointments
    WHERE NOT is_cancelled AND appointment_date IS NOT NULL
    GROUP BY 1
)
SELECT m.appointment_month,
       CAST(m.gross_value AS DECIMAL(20, 4)) AS gross_value,
       CAST(p.gross_value AS DECIMAL(20, 4)) AS previous_year_gross_value,
       ROUND(CAST(m.gross_value AS DOUBLE) * 100 / NULLIF(CAST(p.gross_value AS DOUBLE), 0)) / 100 - 1 AS growth
FROM monthly m
LEFT JOIN monthly p ON p.appointment_month = CAST(m.appointment_month - INTERVAL 12 MONTH AS DATE)
