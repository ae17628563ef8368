-- Graduates and their weighted six-month employment rate per year and level.
WITH entries AS (
    SELECT coalesce(nomenclature_europe_niveau, 'unknown') AS niveau, entry.annee AS annee,
           entry.certifies AS certifies, entry.certifies_vae AS certifies_vae, entry.insertion_6mois AS rate
    FROM fiches, unnest(statistiques) WITH ORDINALITY AS listed(entry, place)
    WHERE regexp_full_match(entry.annee, '[0-9]{4}')
    QUALIFY place = min(place) OVER (PARTITION BY numero_fiche, entry.annee)
)
SELECT annee, niveau, count(*) AS fiche_count,
       coalesce(sum(certifies), 0)::BIGINT AS graduates,
       coalesce(sum(certifies_vae), 0)::BIGINT AS graduates_vae,
       sum(certifies * rate) FILTER (certifies > 0 AND rate BETWEEN 0 AND 100)
           / sum(certifies) FILTER (certifies > 0 AND rate BETWEEN 0 AND 100) AS employment_rate
FROM entries
GROUP BY annee, niveau
