-- The skill blocks after the CSV export has updated the matched ones and added all its other lines.
WITH lines AS (SELECT * FROM csv_blocs WHERE numero_fiche IS NOT NULL),
latest AS (
    SELECT * FROM lines QUALIFY line_id = max(line_id) OVER (PARTITION BY numero_fiche, bloc_competences_code)
)
SELECT b.id, b.numero_fiche, b.bloc_competences_code,
       if(l.line_id IS NULL, b.bloc_competences_libelle, l.bloc_competences_libelle) AS bloc_competences_libelle,
       b.liste_competences, b.modalites_evaluation,
       if(l.line_id IS NULL, 'keep', 'update') AS action
FROM bloc_competences b
LEFT JOIN latest l
    ON l.numero_fiche = b.numero_fiche AND l.bloc_competences_code IS NOT DISTINCT FROM b.bloc_competences_code
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM bloc_competences) + row_number() OVER (ORDER BY line_id),
       numero_fiche, bloc_competences_code, bloc_competences_libelle, NULL, NULL, 'insert'
FROM lines l
ANTI JOIN bloc_competences b
    ON l.numero_fiche = b.numero_fiche AND l.bloc_competences_code IS NOT DISTINCT FROM b.bloc_competences_code
