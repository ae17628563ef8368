-- The active fiches that end at most 365 days after 1 June 2025.
WITH active AS (
    SELECT numero_fiche, correspondances, try_strptime(date_fin_enregistrement, '%d/%m/%Y')::DATE AS end_date
    FROM fiches
    WHERE actif = 'ACTIVE'
      AND regexp_full_match(date_fin_enregistrement, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      AND year(end_date) >= 1
)
SELECT a.numero_fiche, a.end_date, (a.end_date - DATE '2025-06-01')::INTEGER AS days_left,
       (SELECT count(*) FROM partenaires p WHERE p.numero_fiche = a.numero_fiche) AS partner_count,
       EXISTS (
           SELECT 1
           FROM unnest(a.correspondances) AS links(linked)
           JOIN active later ON later.numero_fiche = linked
           WHERE later.end_date > a.end_date
       ) AS has_replacement
FROM active a
WHERE days_left <= 365
