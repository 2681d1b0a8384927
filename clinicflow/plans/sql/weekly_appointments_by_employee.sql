SELECT appointment_employee_short,
       CAST(week(appointment_date) AS INTEGER) AS iso_week,
       COUNT(appointment_id) AS number_of_appointments_per_week
FROM fct_receipts_to_appointments
WHERE NOT is_cancelled
  AND appointment_date >= CAST(date_trunc('year', current_date) AS DATE)
GROUP BY 1, 2
