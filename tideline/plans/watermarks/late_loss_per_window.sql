WITH tagged AS (
    SELECT *, max(event_time) OVER (
        ORDER BY time_bucket(INTERVAL '200 milliseconds', arrival_time)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MILLISECOND PRECEDING
    ) - INTERVAL 1 SECOND AS wm
    FROM shifted_clicks
)
SELECT window_start, count(*) AS click_count,
       count(*) FILTER (event_time <= wm) AS late_count,
       count(*) FILTER (window_start + INTERVAL 5 SECOND <= wm) AS lost_count,
       click_count - lost_count AS final_count
FROM (SELECT *, time_bucket(INTERVAL 5 SECOND, event_time) AS window_start FROM tagged)
WHERE event_time IS NOT NULL
GROUP BY window_start
