WITH tagged AS (
    SELECT *, max(event_time) OVER (
        ORDER BY time_bucket(INTERVAL '200 milliseconds', arrival_time)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MILLISECOND PRECEDING
    ) - INTERVAL 1 SECOND AS wm
    FROM (SELECT * FROM shifted_clicks ORDER BY seq LIMIT 1000)
)
SELECT count(*) AS late_events FROM tagged WHERE event_time <= wm HAVING count(*) > 0
