, visits AS (
    SELECT DISTINCT {'name': r.PAT_Name, 'birth': r.PAT_Geburtsdatum} AS patient, date_trunc('month', a.appointment_date)::DATE AS visit_month
    FROM stg_appointments a JOIN src_receipts r ON r.Nr = a.receipt_id
    WHERE NOT a.is_cancelled AND a.appointment_date IS NOT NULL
),
cohorts AS (SELECT patient, min(visit_month) AS cohort_month FROM visits GROUP BY patient),
sizes AS (SELECT cohort_month, count(*) AS cohort_patients FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, v.visit_month) AS INTEGER) AS months_since,
       s.cohort_patients, count(*) AS active_patients, count(*) / s.cohort_patients AS retention
FROM visits v
JOIN cohorts c ON c.patient IS NOT DISTINCT FROM v.patient
JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, 3
