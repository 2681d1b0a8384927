, counted AS (
    SELECT CAST(date_trunc('month', appointment_date) AS DATE) AS appointment_month,
           appointment_employee_short,
           COUNT(appointment_id) AS number_of_appointments
    FROM fct_receipts_to_appointments
    WHERE NOT is_cancelled
    GROUP BY 1, 2
)
SELECT *, CAST(number_of_appointments AS DOUBLE)
          / NULLIF(SUM(number_of_appointments) OVER (PARTITION BY appointment_month), 0) AS share
FROM counted
