, counted AS (
    SELECT r.receipt_id, r.number_of_appointments, r.number_of_cancellations,
           (SELECT COUNT(*) FROM stg_appointments a WHERE a.receipt_id = r.receipt_id AND a.is_cancelled = FALSE)
               AS counted_appointments,
           (SELECT COUNT(*) FROM stg_appointments a WHERE a.receipt_id = r.receipt_id AND a.is_cancelled = TRUE)
               AS counted_cancellations
    FROM stg_receipts r
)
SELECT receipt_id, number_of_appointments, counted_appointments, number_of_cancellations, counted_cancellations
FROM counted
WHERE number_of_appointments IS DISTINCT FROM counted_appointments
   OR number_of_cancellations IS DISTINCT FROM counted_cancellations
