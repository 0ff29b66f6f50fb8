WITH tagged AS (
    SELECT *, max(event_time) OVER (
        ORDER BY time_bucket(INTERVAL '1 hour', arrival_time)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MILLISECOND PRECEDING
    ) - INTERVAL 1 SECOND AS wm
    FROM shifted_clicks
)
SELECT DISTINCT batch_hour,
       count(*) OVER (ORDER BY batch_hour) AS total_events,
       count(*) FILTER (event_time <= wm) OVER (ORDER BY batch_hour) AS late_events
FROM (SELECT *, time_bucket(INTERVAL '1 hour', arrival_time) AS batch_hour FROM tagged)
