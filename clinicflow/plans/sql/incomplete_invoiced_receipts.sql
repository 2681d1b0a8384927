SELECT r.receipt_id, r.invoice_number, r.number_of_treatments, r.number_of_appointments,
       r.number_of_treatments - r.number_of_appointments AS missing_appointments,
       (SELECT COUNT(*) FROM stg_appointments a WHERE a.receipt_id = r.receipt_id AND NOT a.is_cancelled)
           AS held_appointments
FROM stg_receipts r
WHERE r.invoice_number IS NOT NULL AND r.number_of_appointments < r.number_of_treatments
