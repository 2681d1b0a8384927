, per_key AS (
    SELECT 'stg_employees' AS table_name, 'employee_id' AS column_name, employee_id AS key_value, COUNT(*) AS n
    FROM stg_employees GROUP BY employee_id
    UNION ALL
    SELECT 'stg_appointments', 'appointment_id', appointment_id, COUNT(*) FROM stg_appointments GROUP BY appointment_id
    UNION ALL
    SELECT 'stg_receipts', 'receipt_id', receipt_id, COUNT(*) FROM stg_receipts GROUP BY receipt_id
    UNION ALL
    SELECT 'stg_invoices', 'invoice_id', invoice_id, COUNT(*) FROM stg_invoices GROUP BY invoice_id
    UNION ALL
    SELECT 'stg_invoices', 'receipt_id', receipt_id, COUNT(*) FROM stg_invoices GROUP BY receipt_id
    UNION ALL
    SELECT 'stg_invoice_line_items', 'invoice_line_item_id', invoice_line_item_id, COUNT(*)
    FROM stg_invoice_line_items GROUP BY invoice_line_item_id
)
SELECT table_name, column_name, CAST(key_value AS BIGINT) AS key_value, n AS occurrences
FROM per_key
WHERE key_value IS NOT NULL AND n > 1
