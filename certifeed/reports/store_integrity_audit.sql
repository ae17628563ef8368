-- Per child table, the rows without a number, without a fiche, and equal to another but for their id.
WITH children AS (
    SELECT 'certificateurs' AS table_name, numero_fiche,
           [numero_fiche, siret_certificateur, nom_certificateur, site_internet] AS cells
    FROM certificateurs
    UNION ALL
    SELECT 'partenaires', numero_fiche, [numero_fiche, nom_partenaire, siret_partenaire, habilitation_partenaire]
    FROM partenaires
    UNION ALL
    SELECT 'bloc_competences', numero_fiche,
           [numero_fiche, bloc_competences_code, bloc_competences_libelle, liste_competences, modalites_evaluation]
    FROM bloc_competences
),
counts AS (
    SELECT table_name,
           count(cells) - count(c.numero_fiche) AS no_number,
           count(c.numero_fiche) - count(f.numero_fiche) AS orphan,
           count(cells) - count(DISTINCT cells) AS repeated
    FROM unnest(['certificateurs', 'partenaires', 'bloc_competences']) AS listed(table_name)
    LEFT JOIN children c USING (table_name)
    LEFT JOIN fiches f ON f.numero_fiche = c.numero_fiche
    GROUP BY table_name
)
SELECT table_name, fault, row_count FROM counts UNPIVOT (row_count FOR fault IN (no_number, orphan, repeated))
