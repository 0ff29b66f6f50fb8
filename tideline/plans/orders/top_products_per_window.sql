WITH hopped AS (
    SELECT *, time_bucket(INTERVAL 15 SECOND, event_time) - to_seconds(unnest([0, 15, 30, 45])) AS window_start
    FROM order_events
    WHERE event_time IS NOT NULL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id) AS product_rank,
       product_id, count(*) AS order_count
FROM hopped
WHERE product_id IS NOT NULL
GROUP BY window_start, product_id
QUALIFY product_rank <= 3
