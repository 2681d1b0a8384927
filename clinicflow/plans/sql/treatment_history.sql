SELECT * FROM fct_receipts_to_appointments
ORDER BY receipt_id, appointment_date ASC NULLS FIRST, appointment_id ASC NULLS FIRST
