, monthly AS (
    SELECT CAST(date_trunc('month', appointment_date) AS DATE) AS appointment_month,
           SUM(appointment_gross_value) AS gross_value
    FROM fct_receipts_to_appointments
    WHERE NOT is_cancelled AND appointment_date IS NOT NULL
    GROUP BY 1
)
SELECT appointment_month,
       CAST(gross_value AS DECIMAL(20, 4)) AS gross_value,
       CAST(SUM(COALESCE(gross_value, 0)) OVER (
           PARTITION BY year(appointment_month) ORDER BY appointment_month
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20, 4)) AS year_to_date_gross_value
FROM monthly
