SELECT invoice_recipient_type,
       CAST(year(invoice_date) AS INTEGER) AS invoice_year,
       COUNT(*) AS paid_invoices,
       CAST(SUM(date_diff('day', invoice_date, receipt_date)) AS DOUBLE) / COUNT(*) AS average_days_to_payment
FROM stg_invoices
WHERE receipt_date IS NOT NULL AND total_gross > 0
GROUP BY 1, 2
