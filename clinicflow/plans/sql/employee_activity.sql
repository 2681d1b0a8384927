, staff AS (
    SELECT employee_short, COUNT(*) AS employees,
           COUNT(CASE WHEN employee_dismissed IS NULL OR NOT employee_dismissed THEN 1 END) AS active_employees
    FROM stg_employees
    GROUP BY 1
), activity AS (
    SELECT appointment_employee_short AS employee_short, COUNT(*) AS held_appointments,
           MIN(appointment_date) AS first_appointment_date, MAX(appointment_date) AS last_appointment_date
    FROM fct_receipts_to_appointments
    WHERE NOT is_cancelled AND appointment_employee_short IS NOT NULL
    GROUP BY 1
)
SELECT s.employee_short, s.employees, s.active_employees,
       COALESCE(a.held_appointments, 0) AS held_appointments,
       a.first_appointment_date, a.last_appointment_date
FROM staff s
LEFT JOIN activity a ON a.employee_short = s.employee_short
