-- Every entry of every successful catalog response, in listing order.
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
SELECT response_id, entry_no, title, url, created_at FROM entries
