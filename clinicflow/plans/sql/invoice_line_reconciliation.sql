, per_number AS (
    SELECT invoice_number, COUNT(*) AS line_count, SUM(total_gross) AS lines_total_gross
    FROM stg_invoice_line_items
    GROUP BY 1
)
SELECT i.invoice_id, i.invoice_number, i.total_gross,
       COALESCE(p.line_count, 0) AS line_count,
       CAST(p.lines_total_gross AS DECIMAL(20, 4)) AS lines_total_gross,
       CAST(i.total_gross - COALESCE(p.lines_total_gross, 0) AS DECIMAL(21, 4)) AS difference
FROM stg_invoices i
LEFT JOIN per_number p ON p.invoice_number = i.invoice_number
