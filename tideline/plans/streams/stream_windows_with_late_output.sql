WITH tagged AS (
    SELECT *, max(event_time) OVER (
        ORDER BY time_bucket(INTERVAL '1 hour', arrival_time)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MILLISECOND PRECEDING
    ) - INTERVAL 5 SECOND AS wm
    FROM order_events
), windowed AS (
    SELECT time_bucket(INTERVAL 5 SECOND, event_time) AS window_start,
           window_start + INTERVAL 5 SECOND AS window_end, wm
    FROM tagged
    WHERE event_time IS NOT NULL
)
SELECT window_start,
       count(*) FILTER (wm IS NULL OR window_end > wm) AS order_count,
       count(*) FILTER (window_end <= wm) AS diverted_count,
       window_end <= (SELECT max(event_time) - INTERVAL 5 SECOND FROM order_events) AS is_closed
FROM windowed
GROUP BY window_start, window_end
