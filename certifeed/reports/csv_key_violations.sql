-- The null and repeated keys of the CSV export.
WITH keyed(rule_name, key_1, key_2, has_null, line_id) AS (
    SELECT 'fiche_id', id_fiche, NULL, id_fiche IS NULL, line_id FROM csv_standard
    UNION ALL
    SELECT 'fiche_number', numero_fiche, NULL, false, line_id FROM csv_standard WHERE numero_fiche IS NOT NULL
    UNION ALL
    SELECT 'certifier_key', numero_fiche, siret_certificateur,
           numero_fiche IS NULL OR siret_certificateur IS NULL, line_id
    FROM csv_certificateurs
)
SELECT rule_name, key_1, key_2, if(has_null, 'null_key', 'duplicate') AS problem,
       count(*) AS line_count, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM keyed
GROUP BY rule_name, key_1, key_2, has_null
HAVING has_null OR count(*) > 1
