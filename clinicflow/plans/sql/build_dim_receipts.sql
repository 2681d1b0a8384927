SELECT * FROM dim_receipts
