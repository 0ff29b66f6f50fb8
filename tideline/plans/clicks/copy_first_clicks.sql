SELECT seq, CAST(1 AS BIGINT) AS partition_key, user_id, url, event_time
FROM click_events
ORDER BY seq
LIMIT 500
