SELECT Nr AS invoice_line_item_id, COUNT(*) AS copies
FROM src_invoice_lines
GROUP BY Nr, RZE_Nr, Euro, PAT_Name, PAT_Geburtsdatum, PAT_Versichertennummer, PAT_Status, REZ_Nr, LEI_Nummer,
         Von, Bis, Faktor, Anzahl, Brutto, Zuzahlung, Netto, Eigenanteil, Text, REC_Nummer, Abrechnungscode,
         REZ_Datum, KAS_IK, KAS_Name, TAR_Name, DIA_Diagnose, Arbeitsunfall, Pauschale, MwSt, MwStSatz, Einzelpreis
HAVING COUNT(*) > 1
