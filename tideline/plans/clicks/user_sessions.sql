WITH flagged AS (
    SELECT *, event_time - INTERVAL 5 MINUTE > lag(event_time) OVER (
        PARTITION BY user_id ORDER BY event_time, seq
    ) AS after_pause
    FROM click_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_time, seq) AS session_no
    FROM flagged
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS click_count,
       first(url ORDER BY event_time, seq) AS entry_url, last(url ORDER BY event_time, seq) AS exit_url
FROM numbered
GROUP BY user_id, session_no
