-- The partners after the CSV export has updated the matched ones and added all its other lines.
WITH lines AS (
    SELECT line_id, numero_fiche, nom_partenaire, habilitation_partenaire,
           regexp_replace(coalesce(siret_partenaire, 'UNKNOWN'),
                          '^[\t-\r\x1C-\x1F\x85\pZ]+|[\t-\r\x1C-\x1F\x85\pZ]+$', '', 'g') AS siret,
           [numero_fiche, siret, nom_partenaire] AS match_key
    FROM csv_partenaires
    WHERE numero_fiche IS NOT NULL
),
kept AS (SELECT *, [numero_fiche, siret_partenaire, nom_partenaire] AS match_key FROM partenaires),
latest AS (SELECT * FROM lines QUALIFY line_id = max(line_id) OVER (PARTITION BY match_key))
SELECT p.id, p.numero_fiche, p.nom_partenaire, p.siret_partenaire,
       if(l.line_id IS NULL, p.habilitation_partenaire, l.habilitation_partenaire) AS habilitation_partenaire,
       if(l.line_id IS NULL, 'keep', 'update') AS action
FROM kept p
LEFT JOIN latest l ON l.match_key IS NOT DISTINCT FROM p.match_key
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM partenaires) + row_number() OVER (ORDER BY line_id),
       numero_fiche, nom_partenaire, siret, habilitation_partenaire, 'insert'
FROM lines l
ANTI JOIN kept p ON l.match_key IS NOT DISTINCT FROM p.match_key
