SELECT Nr AS appointment_id, REZ_Nr AS receipt_id, Datum AS raw_date,
       CASE WHEN Datum IS NULL OR Datum = 0 THEN 'missing' ELSE 'before_floor' END AS reason
FROM src_appointments
WHERE Datum IS NULL OR Datum < 70000
