SELECT seq, user_id, url, event_time, max(event_time) OVER (
    ORDER BY time_bucket(INTERVAL '1 hour', arrival_time)
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MILLISECOND PRECEDING
) - INTERVAL 1 SECOND AS wm
FROM shifted_clicks
QUALIFY (event_time <= wm) IS NOT TRUE
