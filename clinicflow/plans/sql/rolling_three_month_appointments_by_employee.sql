, monthly AS (
    SELECT CAST(date_trunc('month', appointment_date) AS DATE) AS appointment_month,
           appointment_employee_short,
           COUNT(appointment_id) AS number_of_appointments
    FROM fct_receipts_to_appointments
    WHERE NOT is_cancelled AND appointment_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT m.appointment_month, m.appointment_employee_short, m.number_of_appointments,
       CAST(SUM(o.number_of_appointments) AS BIGINT) AS appointments_3m
FROM monthly m
JOIN monthly o
  ON o.appointment_employee_short IS NOT DISTINCT FROM m.appointment_employee_short
 AND o.appointment_month BETWEEN CAST(m.appointment_month - INTERVAL 2 MONTH AS DATE) AND m.appointment_month
GROUP BY 1, 2, 3
