-- The size of the four data tables, in a store that has no table per registry.
WITH counts(table_name, row_count) AS (
    SELECT 'fiches', count(*) FROM fiches
    UNION ALL SELECT 'certificateurs', count(*) FROM certificateurs
    UNION ALL SELECT 'partenaires', count(*) FROM partenaires
    UNION ALL SELECT 'bloc_competences', count(*) FROM bloc_competences
    UNION ALL SELECT unnest(['rs', 'rncp']), NULL
)
SELECT table_name, row_count IS NOT NULL AS table_exists, row_count, coalesce(row_count > 0, false) AS has_data
FROM counts
