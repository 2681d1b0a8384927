SELECT * FROM stg_receipts
