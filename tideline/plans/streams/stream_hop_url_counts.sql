WITH hopped AS (
    SELECT *, time_bucket(INTERVAL 15 SECOND, event_time) - to_seconds(unnest([0, 15, 30, 45])) AS window_start
    FROM click_events
    WHERE event_time IS NOT NULL
)
SELECT url, window_start, window_start + INTERVAL 1 MINUTE AS window_end, count(*) AS click_count
FROM hopped
WHERE window_end <= (SELECT max(event_time) - INTERVAL 5 SECOND FROM click_events)
GROUP BY ALL
