-- Brute force: every name is looked for in every text. Columns that the extracts hash are single words and left out.
, stored_names AS (SELECT PAT_Name AS name FROM src_receipts UNION SELECT PAT_Name FROM src_invoice_lines),
name_forms AS (
    SELECT name AS form FROM stored_names
    UNION
    SELECT substr(name, strpos(name, ',') + 1) || ' ' || substr(name, 1, strpos(name, ',') - 1) FROM stored_names WHERE contains(name, ',')
),
names AS (
    SELECT DISTINCT ' ' || lower(array_to_string(regexp_extract_all(form, '[\p{L}\p{Nd}]+'), ' ')) || ' ' AS name
    FROM name_forms WHERE len(regexp_extract_all(form, '[\p{L}\p{Nd}]+')) >= 2
),
texts AS (
    UNPIVOT (SELECT 'raw_appointments' AS table_name, Nr AS row_id, MIT_Kurzname, Kennzeichen, Begruendung FROM src_appointments)
    ON MIT_Kurzname, Kennzeichen, Begruendung INTO NAME column_name VALUE value
    UNION ALL
    UNPIVOT (SELECT 'raw_receipts' AS table_name, Nr AS row_id, REC_Nummer, Art, ZUZ_MIT_Kurzname, MIT_Kurzname, KAS_IK, KAS_Name,
                    DIA_Diagnose, Diagnosetext, Heilmittelbereich, Zustand FROM src_receipts)
    ON REC_Nummer, Art, ZUZ_MIT_Kurzname, MIT_Kurzname, KAS_IK, KAS_Name, DIA_Diagnose, Diagnosetext, Heilmittelbereich, Zustand
    INTO NAME column_name VALUE value
    UNION ALL
    UNPIVOT (SELECT 'raw_invoices' AS table_name, Id AS row_id, Nummer, StornoNummer, Art, KAS_IK,
                    CASE WHEN rtrim(KAS_IK) = '' THEN NULL ELSE Name END AS Name, Land, PLZ, Ort, Zustand FROM src_invoices)
    ON Nummer, StornoNummer, Art, KAS_IK, Name, Land, PLZ, Ort, Zustand INTO NAME column_name VALUE value
    UNION ALL
    UNPIVOT (SELECT 'raw_invoice_line_items' AS table_name, Nr AS row_id, PAT_Status, LEI_Nummer, Text, REC_Nummer, Abrechnungscode,
                    KAS_IK, KAS_Name, TAR_Name, DIA_Diagnose FROM src_invoice_lines)
    ON PAT_Status, LEI_Nummer, Text, REC_Nummer, Abrechnungscode, KAS_IK, KAS_Name, TAR_Name, DIA_Diagnose INTO NAME column_name VALUE value
),
showing AS (
    SELECT value FROM (SELECT DISTINCT value FROM texts) t
    WHERE EXISTS (SELECT 1 FROM names n WHERE contains(' ' || lower(array_to_string(regexp_extract_all(t.value, '[\p{L}\p{Nd}]+'), ' ')) || ' ', n.name))
)
SELECT DISTINCT table_name, column_name, row_id FROM texts WHERE value IN (SELECT value FROM showing)
