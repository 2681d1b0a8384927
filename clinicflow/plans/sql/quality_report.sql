, per_key AS (
    SELECT 'stg_employees' AS table_name, 'employee_id' AS column_name, employee_id AS v, COUNT(*) AS n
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
), failures AS (
    SELECT table_name, column_name,
           COUNT(CASE WHEN v IS NOT NULL AND n > 1 THEN 1 END) AS dup_values,
           COALESCE(SUM(CASE WHEN v IS NULL THEN n END), 0) AS null_rows
    FROM per_key GROUP BY 1, 2
), checks AS (
    SELECT table_name, column_name, 'unique' AS check_name,
           CASE WHEN table_name = 'stg_invoices' AND column_name = 'receipt_id' THEN 'warn' ELSE 'error' END
               AS severity,
           dup_values AS failures
    FROM failures
    UNION ALL
    SELECT table_name, column_name, 'not_null', 'error', null_rows
    FROM failures
    WHERE NOT (table_name = 'stg_invoices' AND column_name = 'receipt_id')
)
SELECT table_name, column_name, check_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN severity = 'error' AND failures > 0 THEN 'error' WHEN failures > 0 THEN 'warn' ELSE 'pass' END
           AS status
FROM checks
