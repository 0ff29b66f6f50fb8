WITH delays (source_name, delay) AS (
    VALUES ('click_events', INTERVAL 5 SECOND),
           ('keyed_clicks', INTERVAL 5 SECOND),
           ('shifted_clicks', INTERVAL 1 SECOND)
), sources AS (
    SELECT 'click_events' AS source_name, event_time, arrival_time FROM click_events
    UNION ALL SELECT 'keyed_clicks', event_time, arrival_time FROM keyed_clicks
    UNION ALL SELECT 'shifted_clicks', event_time, arrival_time FROM shifted_clicks
), tagged AS (
    SELECT *, max(event_time) OVER (
        PARTITION BY source_name
        ORDER BY time_bucket(INTERVAL '200 milliseconds', arrival_time)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MILLISECOND PRECEDING
    ) - delay AS wm, max(event_time) OVER (PARTITION BY source_name) - delay AS final_watermark
    FROM sources
    JOIN delays USING (source_name)
)
SELECT source_name, count(arrival_time) AS total_events, count(*) FILTER (event_time <= wm) AS late_events,
       final_watermark,
       count(*) FILTER (event_time <= final_watermark) AS released_events,
       count(*) FILTER (event_time > final_watermark) AS held_events
FROM delays
LEFT JOIN tagged USING (source_name)
GROUP BY source_name, final_watermark
