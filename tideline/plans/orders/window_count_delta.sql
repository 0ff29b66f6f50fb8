WITH seconds AS (
    SELECT time_bucket(INTERVAL 1 SECOND, event_time) + INTERVAL 999 MILLISECOND AS window_time,
           count(*) AS order_count
    FROM order_events
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT window_time, order_count,
       lag(order_count) OVER (ORDER BY window_time) AS previous_count,
       order_count - previous_count AS diff
FROM seconds
