SELECT r.invoice_id AS reversal_invoice_id,
       r.invoice_number AS reversal_invoice_number,
       r.total_gross AS reversal_total_gross,
       o.invoice_id AS original_invoice_id,
       o.total_gross AS original_total_gross,
       CAST(r.total_gross + o.total_gross AS DECIMAL(11, 4)) AS net_total_gross
FROM stg_invoices r
LEFT JOIN stg_invoices o ON o.invoice_number = r.cancellation_invoice_number
WHERE r.cancellation_invoice_number IS NOT NULL
