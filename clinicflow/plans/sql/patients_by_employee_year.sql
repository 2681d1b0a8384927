-- Distinct patients are counted on the clear-text pair; pseudonymization maps
-- distinct pairs to distinct hashes, so the counts agree.
SELECT a.employee_short,
       CAST(year(a.appointment_date) AS INTEGER) AS appointment_year,
       COUNT(DISTINCT {'name': r.PAT_Name, 'birth': r.PAT_Geburtsdatum}) AS patients,
       COUNT(*) AS appointments
FROM stg_appointments a
JOIN src_receipts r ON r.Nr = a.receipt_id
WHERE NOT a.is_cancelled AND a.appointment_date IS NOT NULL
GROUP BY 1, 2
