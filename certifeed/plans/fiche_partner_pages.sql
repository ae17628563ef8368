-- Each fiche's distinct partners in order of name, cut into pages of 50.
WITH entries AS (
    SELECT min(id) AS id, numero_fiche, nom_partenaire, count(*) AS copies
    FROM partenaires
    WHERE numero_fiche IS NOT NULL
    GROUP BY numero_fiche, nom_partenaire, siret_partenaire, habilitation_partenaire
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY numero_fiche ORDER BY nom_partenaire NULLS LAST, id) AS entry_no
    FROM entries
)
SELECT *, ceil(entry_no / 50)::BIGINT AS page_no, max(page_no) OVER (PARTITION BY numero_fiche) AS page_count
FROM numbered
