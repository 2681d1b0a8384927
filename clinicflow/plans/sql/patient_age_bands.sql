SELECT CASE WHEN patient_age IS NULL THEN 'unknown'
            WHEN patient_age < 0 OR patient_age > 120 THEN 'implausible'
            WHEN patient_age <= 17 THEN '0-17'
            WHEN patient_age <= 39 THEN '18-39'
            WHEN patient_age <= 59 THEN '40-59'
            WHEN patient_age <= 79 THEN '60-79'
            ELSE '80-120' END AS age_band,
       COUNT(*) AS lines,
       CAST(SUM(total_gross) AS DECIMAL(20, 4)) AS gross
FROM stg_invoice_line_items
GROUP BY 1
