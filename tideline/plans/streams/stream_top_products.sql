WITH sales AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start
    FROM order_events
    WHERE event_time IS NOT NULL AND product_id IS NOT NULL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id) AS product_rank,
       product_id, count(*) AS order_count
FROM sales
WHERE window_start + INTERVAL 1 MINUTE <= (SELECT max(event_time) - INTERVAL 5 SECOND FROM order_events)
GROUP BY window_start, product_id
QUALIFY product_rank <= 3
