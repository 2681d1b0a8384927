SELECT receipt_id, receipt_employee_short,
       MAX(appointment_date) AS last_appointment_date,
       MAX(number_of_treatments) AS treatments_on_receipt,
       MAX(number_of_appointments) AS appointments_on_receipt
FROM fct_receipts_to_appointments
WHERE invoice_number IS NULL AND receipt_employee_short IS NOT NULL
GROUP BY 1, 2
ORDER BY CAST(MAX(number_of_appointments) AS DOUBLE) / NULLIF(MAX(number_of_treatments), 0) DESC NULLS LAST
