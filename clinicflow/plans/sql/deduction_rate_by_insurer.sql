SELECT ik_number,
       COUNT(*) AS invoices,
       CAST(SUM(total_gross) AS DECIMAL(20, 4)) AS total_gross,
       CAST(COALESCE(SUM(deduction), 0) AS DECIMAL(20, 4)) AS total_deduction,
       CAST(COALESCE(SUM(deduction), 0) AS DOUBLE) / NULLIF(CAST(SUM(total_gross) AS DOUBLE), 0) AS deduction_rate
FROM stg_invoices
WHERE ik_number IS NOT NULL AND total_gross > 0
GROUP BY 1
