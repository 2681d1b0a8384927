, counted_lines AS (
    SELECT DISTINCT l.* FROM src_invoice_lines l
    WHERE l.REC_Nummer <> ''
      AND EXISTS (SELECT 1 FROM stg_invoices i WHERE i.invoice_number = l.REC_Nummer AND i.cancellation_invoice_number IS NULL)
      AND NOT EXISTS (SELECT 1 FROM stg_invoices i WHERE i.cancellation_invoice_number = l.REC_Nummer)
),
billed AS (SELECT REZ_Nr, count(*) AS n, sum(Brutto) AS gross FROM counted_lines GROUP BY REZ_Nr),
performed AS (SELECT receipt_id, sum(gross_value) AS gross FROM stg_appointments WHERE NOT is_cancelled GROUP BY receipt_id)
SELECT r.receipt_id, r.invoice_number, COALESCE(p.gross, 0) AS performed_gross, COALESCE(b.n, 0) AS billed_lines,
       COALESCE(b.gross, 0) AS billed_gross, COALESCE(p.gross, 0) - COALESCE(b.gross, 0) AS difference
FROM stg_receipts r
LEFT JOIN performed p ON p.receipt_id = r.receipt_id
LEFT JOIN billed b ON b.REZ_Nr = r.receipt_id
