SELECT CAST(date_trunc('month', receipt_date) AS DATE) AS receipt_month,
       CASE receipt_type WHEN 'P' THEN 'PKV' WHEN 'K' THEN 'GKV' WHEN 'Z' THEN 'Sonstige' ELSE 'unknown' END
           AS receipt_type,
       COUNT(*) AS new_receipts,
       CAST(SUM(number_of_treatments) AS BIGINT) AS treatments_prescribed
FROM stg_receipts
GROUP BY 1, 2
