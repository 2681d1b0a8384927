SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
       invoice_recipient_type,
       COUNT(*) AS invoices,
       CAST(SUM(date_diff('day', invoice_date, due_date)) AS DOUBLE)
           / NULLIF(COUNT(date_diff('day', invoice_date, due_date)), 0) AS average_days_to_due,
       COUNT(receipt_date) AS paid_invoices,
       CAST(SUM(date_diff('day', invoice_date, receipt_date)) AS DOUBLE)
           / NULLIF(COUNT(date_diff('day', invoice_date, receipt_date)), 0) AS average_days_to_payment,
       COUNT(first_dunning_date) AS reminded_invoices
FROM stg_invoices
WHERE cancellation_invoice_number IS NULL
GROUP BY 1, 2
