WITH seconds AS (
    SELECT time_bucket(INTERVAL 1 SECOND, event_time) AS second_start, count(*) AS orders
    FROM order_events
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT time_bucket(INTERVAL 1 MINUTE, second_start) AS window_start, CAST(sum(orders) AS BIGINT) AS order_count,
       count(*) AS active_seconds, max(orders) AS peak_count,
       first(second_start ORDER BY orders DESC, second_start) AS peak_second
FROM seconds
GROUP BY window_start
HAVING window_start + INTERVAL 1 MINUTE <= (SELECT max(event_time) - INTERVAL 5 SECOND FROM order_events)
