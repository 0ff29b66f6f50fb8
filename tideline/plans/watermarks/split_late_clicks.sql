WITH tagged AS (
    SELECT *, max(event_time) OVER (
        ORDER BY time_bucket(INTERVAL '200 milliseconds', arrival_time)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MILLISECOND PRECEDING
    ) - INTERVAL 1 SECOND AS wm
    FROM shifted_clicks
)
SELECT seq, user_id, url, event_time, wm, epoch_ms(wm) - epoch_ms(event_time) AS late_ms
FROM tagged
WHERE event_time <= wm
