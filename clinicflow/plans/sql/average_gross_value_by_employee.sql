SELECT appointment_employee_short,
       CAST(SUM(appointment_gross_value) AS DOUBLE) / NULLIF(COUNT(appointment_gross_value), 0)
           AS average_appointment_gross_value
FROM fct_receipts_to_appointments
WHERE NOT is_cancelled AND appointment_date >= DATE '2024-01-01'
GROUP BY 1
