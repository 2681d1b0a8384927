-- Patients are counted on the clear-text name, which pseudonymization maps one to one.
, lines AS (
    SELECT DISTINCT ON (Nr) Nr, {'name': PAT_Name, 'year': year(DATE '1801-01-01' + CAST(PAT_Geburtsdatum AS INTEGER))} AS patient,
           CAST(year(DATE '1801-01-01' + CAST(PAT_Geburtsdatum AS INTEGER)) AS INTEGER) AS y, NULLIF(KAS_IK, '') AS i, NULLIF(DIA_Diagnose, '') AS d
    FROM src_invoice_lines
), levels AS (
    SELECT *, 0 AS step, y AS cy, i AS ci, d AS cd FROM lines
    UNION ALL SELECT *, 1, y, i, split_part(d, '.', 1) FROM lines
    UNION ALL SELECT *, 2, y - y % 10, i, split_part(d, '.', 1) FROM lines
    UNION ALL SELECT *, 3, y - y % 10, i, left(split_part(d, '.', 1), 1) FROM lines
    UNION ALL SELECT *, 4, y - y % 10, NULL, left(split_part(d, '.', 1), 1) FROM lines
), sharing AS (
    SELECT step, cy, ci, cd, COUNT(DISTINCT patient) AS patients FROM levels GROUP BY ALL
), steps AS (
    SELECT DISTINCT l.y, l.i, l.d, l.step, s.patients
    FROM levels l JOIN sharing s ON l.step = s.step AND l.cy IS NOT DISTINCT FROM s.cy AND l.ci IS NOT DISTINCT FROM s.ci AND l.cd IS NOT DISTINCT FROM s.cd
), combinations AS (
    SELECT y, i, d, COUNT(DISTINCT patient) AS patients, COUNT(*) AS lines FROM lines GROUP BY ALL
)
SELECT c.y AS birth_year, c.i AS insurer_ik, c.d AS diagnosis, c.patients, c.lines,
       CAST(MIN(s.step) FILTER (s.patients >= 5) AS INTEGER) AS safe_step
FROM combinations c JOIN steps s ON c.y IS NOT DISTINCT FROM s.y AND c.i IS NOT DISTINCT FROM s.i AND c.d IS NOT DISTINCT FROM s.d
WHERE c.patients < 5
GROUP BY ALL
