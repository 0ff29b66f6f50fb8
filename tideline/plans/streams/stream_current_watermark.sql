WITH tagged AS (
    SELECT *, max(event_time) OVER (
        ORDER BY time_bucket(INTERVAL '1 hour', arrival_time)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MILLISECOND PRECEDING
    ) - INTERVAL 5 SECOND AS wm
    FROM click_events
)
SELECT seq, user_id, url, event_time, time_bucket(INTERVAL '1 hour', arrival_time) AS batch_hour, wm FROM tagged
