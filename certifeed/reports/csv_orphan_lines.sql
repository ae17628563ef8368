-- The child lines of the CSV export whose number no line of fiches has.
SELECT *
FROM (
    SELECT 'csv_certificateurs' AS table_name, line_id, numero_fiche FROM csv_certificateurs
    UNION ALL SELECT 'csv_partenaires', line_id, numero_fiche FROM csv_partenaires
    UNION ALL SELECT 'csv_blocs', line_id, numero_fiche FROM csv_blocs
) lines
WHERE numero_fiche IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM csv_standard s WHERE s.numero_fiche = lines.numero_fiche)
