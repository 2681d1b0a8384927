SELECT receipt_id, receipt_date, invoice_number, employee_short, number_of_treatments, number_of_appointments
FROM stg_receipts r
WHERE NOT EXISTS (SELECT 1 FROM stg_appointments a WHERE a.receipt_id = r.receipt_id)
