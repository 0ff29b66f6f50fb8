WITH minutes AS (
    SELECT product_id, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, count(*) AS order_count
    FROM order_events
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       lag(order_count) OVER history AS previous_count,
       order_count - previous_count AS diff,
       CAST(coalesce(sum(order_count) OVER (
           history RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
       ), 0) AS BIGINT) AS trailing_count,
       order_count >= 5 AND 10 * order_count > 3 * trailing_count AS is_surge
FROM minutes
WINDOW history AS (PARTITION BY product_id ORDER BY window_start)
