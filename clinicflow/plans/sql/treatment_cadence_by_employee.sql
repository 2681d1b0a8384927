, pooled AS (
    SELECT appointment_employee_short,
           SUM(days_between_first_and_last_appointment) AS s,
           SUM(appointment_count - 1) AS t
    FROM dim_receipts
    GROUP BY 1
)
SELECT appointment_employee_short,
       CAST(CASE WHEN t <> 0 THEN
           CAST(sign(s) * sign(t) * ((20000 * abs(s) + abs(t)) // (2 * abs(t))) AS DECIMAL(18, 0)) * 0.0001
       END AS DECIMAL(7, 4)) AS average_days_between_appointments
FROM pooled
