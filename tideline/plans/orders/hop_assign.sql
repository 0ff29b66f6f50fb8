WITH hopped AS (
    SELECT *, time_bucket(INTERVAL 15 SECOND, event_time) - to_seconds(unnest([0, 15, 30, 45])) AS window_start
    FROM order_events
    WHERE event_time IS NOT NULL
)
SELECT seq, customer_id, product_id, event_time, window_start,
       window_start + INTERVAL 1 MINUTE AS window_end,
       window_end - INTERVAL 1 MILLISECOND AS window_time
FROM hopped
