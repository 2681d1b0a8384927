SELECT receipt_type, COUNT(*) AS receipts,
       MIN(receipt_date) AS first_receipt_date, MAX(receipt_date) AS last_receipt_date
FROM stg_receipts
WHERE receipt_type IS NULL OR receipt_type NOT IN ('P', 'K', 'Z')
GROUP BY 1
