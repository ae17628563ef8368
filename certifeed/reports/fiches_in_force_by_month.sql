-- Per month and level, the fiches that were in force, began and ended.
WITH spans AS (
    SELECT coalesce(nomenclature_europe_niveau, 'unknown') AS niveau,
           try_strptime(date_effet, '%d/%m/%Y') AS first_day,
           try_strptime(date_fin_enregistrement, '%d/%m/%Y') AS last_day
    FROM fiches
    WHERE regexp_full_match(date_effet, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      AND regexp_full_match(date_fin_enregistrement, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      AND year(first_day) >= 1 AND first_day <= last_day
),
months AS (
    SELECT niveau, date_trunc('month', first_day) AS first_month, date_trunc('month', last_day) AS last_month,
           unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS in_month
    FROM spans
)
SELECT in_month::DATE AS month_start, niveau, count(*) AS in_force,
       count(*) FILTER (in_month = first_month) AS started, count(*) FILTER (in_month = last_month) AS ended
FROM months
GROUP BY in_month, niveau
