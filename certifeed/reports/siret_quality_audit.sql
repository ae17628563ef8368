-- Rows and fiches per table and quality of SIRET.
WITH sirets(table_name, numero_fiche, siret) AS (
    SELECT 'certificateurs', numero_fiche, siret_certificateur FROM certificateurs
    UNION ALL SELECT 'partenaires', numero_fiche, siret_partenaire FROM partenaires
    UNION ALL SELECT 'csv_certificateurs', numero_fiche, siret_certificateur FROM csv_certificateurs
    UNION ALL SELECT 'csv_partenaires', numero_fiche, siret_partenaire FROM csv_partenaires
)
SELECT table_name,
       CASE WHEN siret IS NULL
              OR regexp_full_match(siret, '[\t-\r\x1C-\x1F\x85\pZ]*(UNKNOWN)?[\t-\r\x1C-\x1F\x85\pZ]*') THEN 'missing'
            WHEN regexp_full_match(siret, '[0-9]{14}') THEN 'clean'
            WHEN length(regexp_replace(siret, '[^0-9]', '', 'g')) = 14 THEN 'punctuated'
            WHEN length(regexp_replace(siret, '[^0-9]', '', 'g')) = 9 THEN 'company_only'
            ELSE 'invalid' END AS quality,
       count(*) AS row_count, count(DISTINCT numero_fiche) AS fiche_count
FROM sirets
GROUP BY ALL
