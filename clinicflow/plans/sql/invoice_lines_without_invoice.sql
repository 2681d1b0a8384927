SELECT invoice_line_item_id, invoice_number, receipt_id, invoice_date, total_gross
FROM stg_invoice_line_items l
WHERE NOT EXISTS (SELECT 1 FROM stg_invoices i WHERE i.invoice_number = l.invoice_number)
