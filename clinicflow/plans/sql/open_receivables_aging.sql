, open_invoices AS (
    SELECT i.*, date_diff('day', i.due_date, current_date) AS days
    FROM stg_invoices i
    WHERE i.receipt_date IS NULL
      AND i.invoice_date <= current_date
      AND i.total_gross > 0
      AND i.cancellation_invoice_number IS NULL
      AND NOT EXISTS (SELECT 1 FROM stg_invoices r WHERE r.cancellation_invoice_number = i.invoice_number)
)
SELECT invoice_recipient_type,
       CASE WHEN days <= 0 THEN 'not_due' WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60'
            WHEN days <= 90 THEN '61-90' ELSE 'over_90' END AS bucket,
       COUNT(*) AS invoices,
       CAST(SUM(COALESCE(total_gross, 0) - COALESCE(partial_payment, 0) - COALESCE(deduction, 0))
            AS DECIMAL(22, 4)) AS open_amount
FROM open_invoices
GROUP BY 1, 2
