WITH tagged AS (
    SELECT *, max(event_time) OVER (
        ORDER BY time_bucket(INTERVAL '200 milliseconds', arrival_time)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MILLISECOND PRECEDING
    ) - INTERVAL 1 SECOND AS wm
    FROM shifted_clicks
)
SELECT DISTINCT tick_start,
       count(*) OVER (ORDER BY tick_start) AS total_events,
       count(*) FILTER (event_time <= wm) OVER (ORDER BY tick_start) AS late_events
FROM (SELECT *, time_bucket(INTERVAL '200 milliseconds', arrival_time) AS tick_start FROM tagged)
