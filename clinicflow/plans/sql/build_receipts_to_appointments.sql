SELECT * FROM fct_receipts_to_appointments
