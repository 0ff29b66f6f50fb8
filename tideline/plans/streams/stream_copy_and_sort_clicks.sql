WITH seconds AS (
    SELECT time_bucket(INTERVAL 1 SECOND, arrival_time) + INTERVAL 1 SECOND AS check_time, max(event_time) AS latest
    FROM click_events
    GROUP BY ALL
), checks AS (
    SELECT check_time,
           CASE WHEN check_time >= (SELECT min(arrival_time) FROM click_events) + INTERVAL 10 SECOND
                THEN max(latest) OVER (ORDER BY check_time) - INTERVAL 5 SECOND END AS wm
    FROM seconds
)
SELECT seq, row_number() OVER (ORDER BY event_time, seq) AS sort_position, user_id, url, event_time, wm
FROM click_events
ASOF LEFT JOIN checks ON arrival_time >= check_time
WHERE event_time <= (SELECT max(wm) FROM checks) AND (wm IS NULL OR event_time > wm)
