WITH tagged AS (
    SELECT *, max(event_time) OVER (
        ORDER BY time_bucket(INTERVAL '200 milliseconds', arrival_time)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MILLISECOND PRECEDING
    ) - INTERVAL 5 SECOND AS wm
    FROM order_events
)
SELECT time_bucket(INTERVAL '200 milliseconds', arrival_time) AS tick_start,
       count(*) AS row_count, max(event_time) AS max_event_time, wm
FROM tagged
GROUP BY ALL
