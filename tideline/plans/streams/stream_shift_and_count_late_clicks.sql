WITH shifted AS (
    SELECT time_bucket(INTERVAL '1 hour', arrival_time) AS batch_hour,
           event_time + to_seconds(CAST('0x' || left(md5(CAST(seq AS VARCHAR)), 8) AS BIGINT) % 6) AS event_time
    FROM click_events
), tagged AS (
    SELECT *, max(event_time) OVER (
        ORDER BY batch_hour RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MILLISECOND PRECEDING
    ) - INTERVAL 1 SECOND AS wm
    FROM shifted
)
SELECT DISTINCT batch_hour, wm,
       count(*) OVER (ORDER BY batch_hour) AS total_events,
       count(*) FILTER (event_time <= wm) OVER (ORDER BY batch_hour) AS late_events
FROM tagged
