WITH stepped AS (
    SELECT *,
           time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
           time_bucket(INTERVAL 1 MINUTE, event_time) + to_seconds(unnest([15, 30, 45, 60])) AS window_end
    FROM order_events
)
SELECT product_id, window_start, window_end, count(*) AS order_count, sum(price) AS revenue
FROM stepped
WHERE window_end > event_time
GROUP BY ALL
