SELECT appointment_id, receipt_id, appointment_date, employee_short, is_cancelled, gross_value
FROM stg_appointments a
WHERE NOT EXISTS (SELECT 1 FROM stg_receipts r WHERE r.receipt_id = a.receipt_id)
