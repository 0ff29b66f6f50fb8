WITH hopped AS (
    SELECT *, time_bucket(INTERVAL 15 SECOND, event_time) - to_seconds(unnest([0, 15, 30, 45])) AS window_start
    FROM order_events
    WHERE event_time IS NOT NULL
)
SELECT product_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS order_count, sum(price) AS revenue
FROM hopped
GROUP BY ALL
