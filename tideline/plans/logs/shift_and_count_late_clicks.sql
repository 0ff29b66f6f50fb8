WITH shifted AS (
    SELECT arrival_time,
           event_time + to_seconds(CAST('0x' || left(md5(CAST(seq AS VARCHAR)), 8) AS BIGINT) % 6) AS event_time
    FROM click_events
), tagged AS (
    SELECT *, max(event_time) OVER (
        ORDER BY time_bucket(INTERVAL '200 milliseconds', arrival_time)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MILLISECOND PRECEDING
    ) - INTERVAL 1 SECOND AS wm
    FROM shifted
)
SELECT count(*) AS total_events, count(*) FILTER (event_time <= wm) AS late_events FROM tagged
