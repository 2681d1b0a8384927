SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
       CASE WHEN third_dunning_date IS NOT NULL THEN 3
            WHEN second_dunning_date IS NOT NULL THEN 2
            WHEN first_dunning_date IS NOT NULL THEN 1
            ELSE 0 END AS dunning_level,
       COUNT(*) AS invoices,
       CAST(SUM(total_gross) AS DECIMAL(20, 4)) AS total_gross
FROM stg_invoices
GROUP BY 1, 2
