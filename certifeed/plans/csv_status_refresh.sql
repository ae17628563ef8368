-- The stored fiches whose status differs from the last one that the CSV export states for their number.
WITH stated AS (
    SELECT numero_fiche, arg_max(actif, line_id) AS actif
    FROM csv_standard
    WHERE actif IS NOT NULL
    GROUP BY numero_fiche
)
SELECT numero_fiche, intitule, fiches.actif AS previous_actif, stated.actif
FROM fiches
JOIN stated USING (numero_fiche)
WHERE fiches.actif IS DISTINCT FROM stated.actif
