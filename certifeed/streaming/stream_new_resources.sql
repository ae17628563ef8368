-- Each url that the catalog ever listed, with its first title and when it was seen.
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
)
SELECT url, first(title ORDER BY fetched_at, response_id, entry_no) AS title,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(DISTINCT response_id) AS response_count
FROM entries
WHERE url <> ''
GROUP BY url
