-- The block labels that at least two stored fiches have, ignoring case and spacing.
SELECT trim(regexp_replace(lower(b.bloc_competences_libelle), '[\t-\r\x1C-\x1F\x85\pZ]+', ' ', 'g'), ' ') AS label,
       count(*) AS block_count,
       count(DISTINCT numero_fiche) AS fiche_count,
       count(DISTINCT numero_fiche) FILTER (f.actif = 'ACTIVE') AS active_fiches,
       count(DISTINCT f.nomenclature_europe_niveau) AS level_count,
       min(numero_fiche) AS first_fiche
FROM bloc_competences b
JOIN fiches f USING (numero_fiche)
WHERE label <> ''
GROUP BY label
HAVING fiche_count > 1
