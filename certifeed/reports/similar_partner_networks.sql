-- The pairs of fiches whose networks of at least five establishments have a Jaccard index of 0.6 or more.
WITH delivered AS (
    SELECT DISTINCT numero_fiche, regexp_replace(siret_partenaire, '[^0-9]', '', 'g') AS siret
    FROM partenaires
    WHERE length(siret) = 14
),
networks AS (
    SELECT numero_fiche, siret, correspondances, count(*) OVER (PARTITION BY numero_fiche) AS members
    FROM delivered
    JOIN fiches USING (numero_fiche)
    QUALIFY members >= 5
)
SELECT a.numero_fiche AS fiche_a, b.numero_fiche AS fiche_b, count(*) AS shared_partners,
       count(*) / (a.members + b.members - count(*)) AS similarity,
       coalesce(bool_or(b.numero_fiche IN a.correspondances OR a.numero_fiche IN b.correspondances), false)
           AS already_linked
FROM networks a
JOIN networks b ON a.siret = b.siret AND a.numero_fiche < b.numero_fiche
GROUP BY a.numero_fiche, b.numero_fiche, a.members, b.members
HAVING similarity >= 0.6
