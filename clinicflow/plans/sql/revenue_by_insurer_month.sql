SELECT insurance_name,
       CAST(date_trunc('month', invoice_date) AS DATE) AS prescription_month,
       COUNT(*) AS lines,
       CAST(SUM(total_gross) AS DECIMAL(20, 4)) AS gross,
       CAST(SUM(supplement) AS DECIMAL(20, 4)) AS supplement
FROM stg_invoice_line_items
GROUP BY 1, 2
