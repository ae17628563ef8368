-- Records and arrival times per XML file of the feed.
SELECT snapshot_date, registry, file_name, count(*) AS record_count,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM feed_records
GROUP BY snapshot_date, registry, file_name
