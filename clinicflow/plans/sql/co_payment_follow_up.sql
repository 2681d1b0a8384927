SELECT receipt_id, receipt_date, employee_short, supplementary_payment_status, s.Bezeichnung AS status_name,
       COALESCE(supplementary_payment_reminder, 0) AS reminders,
       DATE '2026-12-31' - receipt_date AS days_since_receipt,
       COALESCE(supplementary_payment, 0) - COALESCE(supplementary_payment_amount, 0) AS open_amount
FROM stg_receipts LEFT JOIN src_co_payment_states s ON s.Status = supplementary_payment_status
WHERE COALESCE(supplementary_payment, 0) - COALESCE(supplementary_payment_amount, 0) > 0 AND COALESCE(s.Offen, 1) <> 0
ORDER BY reminders DESC, days_since_receipt DESC NULLS LAST, receipt_id
