-- Runs that came over 18 hours after the previous one, lost over 10% of a volume or logged none.
WITH gaps AS (
    SELECT id, synced_at,
           (epoch_us(synced_at) - lag(epoch_us(synced_at)) OVER (ORDER BY synced_at, id)) // 1000000 AS observed
    FROM sync_status
),
volumes AS (
    SELECT id, synced_at, measure, observed::BIGINT AS observed,
           lag(observed::BIGINT) OVER (PARTITION BY measure ORDER BY synced_at, id) AS earlier
    FROM sync_status
    UNPIVOT INCLUDE NULLS (observed FOR measure IN (fiches, certificateurs, partenaires, blocs))
)
SELECT id, synced_at, 'outage' AS incident, 'seconds' AS measure, observed, NULL::BIGINT AS earlier
FROM gaps
WHERE observed > 18 * 3600
UNION ALL
SELECT id, synced_at, if(observed IS NULL, 'missing', 'drop'), measure, observed, earlier
FROM volumes
WHERE observed IS NULL OR observed < 0.9 * earlier
