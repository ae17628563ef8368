-- One entry per establishment, over its rows as certifier and as partner.
WITH roles AS (
    SELECT *
    FROM (
        SELECT regexp_replace(siret_certificateur, '[^0-9]', '', 'g') AS siret,
               nom_certificateur AS name, numero_fiche, true AS certifies
        FROM certificateurs
        UNION ALL
        SELECT regexp_replace(siret_partenaire, '[^0-9]', '', 'g'), nom_partenaire, numero_fiche, false FROM partenaires
    )
    WHERE length(siret) = 14
),
counted AS (SELECT *, count(name) OVER (PARTITION BY siret, name) AS uses FROM roles)
SELECT siret, first(name ORDER BY uses DESC, name) AS usual_name, count(DISTINCT name) AS name_count,
       count(DISTINCT numero_fiche) FILTER (certifies) AS certified_fiches,
       count(DISTINCT numero_fiche) FILTER (NOT certifies) AS partnered_fiches,
       count(DISTINCT numero_fiche) FILTER (actif = 'ACTIVE') AS active_fiches
FROM counted
LEFT JOIN fiches USING (numero_fiche)
GROUP BY siret
