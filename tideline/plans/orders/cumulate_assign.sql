WITH stepped AS (
    SELECT *,
           time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
           time_bucket(INTERVAL 1 MINUTE, event_time) + to_seconds(unnest([15, 30, 45, 60])) AS window_end
    FROM order_events
)
SELECT seq, customer_id, product_id, event_time, window_start, window_end,
       window_end - INTERVAL 1 MILLISECOND AS window_time
FROM stepped
WHERE window_end > event_time
