SELECT receipt_id,
       COUNT(*) AS line_rows,
       CAST(SUM(total_gross) AS DECIMAL(20, 4)) AS billed_gross,
       CAST(SUM(total_net) AS DECIMAL(20, 4)) AS billed_net,
       MAX(flat_rate) AS flat_rate_once
FROM stg_invoice_line_items
GROUP BY 1
