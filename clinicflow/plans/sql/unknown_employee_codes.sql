, used AS (
    SELECT 'appointments' AS source_table, employee_short FROM stg_appointments
    UNION ALL
    SELECT 'receipts' AS source_table, employee_short FROM stg_receipts
)
SELECT source_table, employee_short, COUNT(*) AS rows
FROM used
WHERE employee_short IS NOT NULL AND employee_short <> ''
  AND employee_short NOT IN (SELECT employee_short FROM stg_employees WHERE employee_short IS NOT NULL)
GROUP BY 1, 2
