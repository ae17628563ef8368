-- The url that each of the three rules picks from each response, per export family.
WITH responses AS (
    SELECT DISTINCT response_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS body
    FROM catalog_responses
    WHERE http_status = 200
),
entries AS (
    SELECT response_id, fetched_at, entry_no::INTEGER AS entry_no,
           coalesce(entry ->> 'title', '') AS title,
           coalesce(entry ->> 'url', '') AS url,
           coalesce(entry ->> 'created_at', '') AS created_at
    FROM responses, unnest(json_extract(body, '$.data[*]')) WITH ORDINALITY AS listed(entry, entry_no)
),
asked AS (
    SELECT response_id, strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%d') AS run_day,
           unnest(['export-fiches-rncp-v4-1', 'export-fiches-rs-v4-1']) AS family
    FROM responses
)
SELECT a.response_id, a.family, count(e.entry_no) AS candidate_count,
       first(e.url ORDER BY e.title DESC, e.entry_no DESC) AS by_title,
       first(e.url ORDER BY e.created_at DESC, e.entry_no) AS by_created_at,
       first(e.url ORDER BY e.entry_no) FILTER (contains(e.title, a.run_day)) AS by_run_date
FROM asked a
LEFT JOIN entries e ON e.response_id = a.response_id AND contains(e.title, a.family)
GROUP BY a.response_id, a.family
