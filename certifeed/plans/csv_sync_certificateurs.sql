-- The certifiers mirrored from the CSV export by number and SIRET, with the action taken on each.
WITH latest AS (
    SELECT numero_fiche, coalesce(siret_certificateur, '') AS siret, nom_certificateur
    FROM csv_certificateurs
    WHERE numero_fiche IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY numero_fiche, siret)
)
SELECT coalesce(c.numero_fiche, l.numero_fiche) AS numero_fiche,
       coalesce(c.siret_certificateur, l.siret) AS siret_certificateur,
       CASE WHEN l.siret IS NULL THEN c.nom_certificateur ELSE l.nom_certificateur END AS nom_certificateur,
       c.site_internet,
       CASE WHEN l.siret IS NULL THEN 'delete' WHEN c.numero_fiche IS NULL THEN 'insert' ELSE 'update' END AS action
FROM certificateurs c
FULL JOIN latest l ON l.numero_fiche = c.numero_fiche AND l.siret = c.siret_certificateur
