-- For each occupation, the five active fiches with the most partner establishments.
WITH delivered AS (
    SELECT DISTINCT numero_fiche, regexp_replace(siret_partenaire, '[^0-9]', '', 'g') AS siret
    FROM partenaires
    WHERE length(siret) = 14
),
offered AS (
    SELECT DISTINCT entry.code AS rome_code, numero_fiche, intitule,
           (SELECT count(*) FROM delivered d WHERE d.numero_fiche = f.numero_fiche) AS establishment_count
    FROM fiches f, unnest(codes_rome) AS listed(entry)
    WHERE actif = 'ACTIVE' AND entry.code IS NOT NULL
)
SELECT rome_code,
       row_number() OVER (PARTITION BY rome_code ORDER BY establishment_count DESC, numero_fiche)::INTEGER AS place,
       numero_fiche, intitule, establishment_count
FROM offered
QUALIFY place <= 5
