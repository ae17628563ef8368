-- Fiches and distinct partner establishments for every subset of registry, level and status.
WITH delivered AS (
    SELECT DISTINCT numero_fiche, regexp_replace(siret_partenaire, '[^0-9]', '', 'g') AS siret
    FROM partenaires
    WHERE length(siret) = 14
),
faceted AS (
    SELECT numero_fiche,
           coalesce(nullif(regexp_extract(numero_fiche, '^(RNCP|RS)'), ''), 'other') AS registry,
           coalesce(nomenclature_europe_niveau, 'unknown') AS niveau,
           coalesce(actif, 'unknown') AS actif
    FROM fiches
)
SELECT registry, niveau, actif,
       count(DISTINCT numero_fiche) AS fiche_count, count(DISTINCT siret) AS establishment_count
FROM faceted
LEFT JOIN delivered USING (numero_fiche)
GROUP BY CUBE (registry, niveau, actif)
HAVING count(*) > 0
