WITH ticks AS (
    SELECT time_bucket(INTERVAL '200 milliseconds', arrival_time) + INTERVAL 200 MILLISECOND AS tick_end,
           max(event_time) AS latest
    FROM order_events
    WHERE event_time IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT wm, min(tick_end) AS closed_at
    FROM (SELECT tick_end, max(latest) OVER (ORDER BY tick_end) - INTERVAL 5 SECOND AS wm FROM ticks)
    GROUP BY wm
), spans AS (
    SELECT DISTINCT time_bucket(INTERVAL 5 SECOND, event_time) AS window_start,
           window_start + INTERVAL 5 SECOND AS window_end
    FROM order_events
    WHERE event_time IS NOT NULL
)
SELECT window_start, window_end, closed_at, epoch_ms(closed_at) - epoch_ms(window_end) AS latency_ms
FROM spans
ASOF LEFT JOIN steps ON window_end <= wm
