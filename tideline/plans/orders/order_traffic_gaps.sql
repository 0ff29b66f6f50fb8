WITH counts AS (
    SELECT time_bucket(INTERVAL 5 SECOND, event_time) AS window_start, count(*) AS orders
    FROM order_events
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT window_start + INTERVAL 5 SECOND AS gap_start,
       lead(window_start) OVER (ORDER BY window_start) AS gap_end,
       (epoch_ms(gap_end) - epoch_ms(gap_start)) // 5000 AS empty_windows,
       orders AS count_before,
       lead(orders) OVER (ORDER BY window_start) AS count_after
FROM counts
QUALIFY gap_end > gap_start
