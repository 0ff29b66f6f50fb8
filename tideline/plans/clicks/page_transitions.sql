WITH moves AS (
    SELECT user_id, lag(url) OVER visit AS from_url, url AS to_url,
           epoch_ms(event_time) - epoch_ms(lag(event_time) OVER visit) AS gap_ms
    FROM click_events
    WHERE user_id IS NOT NULL AND url IS NOT NULL AND event_time IS NOT NULL
    WINDOW visit AS (PARTITION BY user_id ORDER BY event_time, seq)
)
SELECT from_url, to_url, count(*) AS move_count, count(DISTINCT user_id) AS user_count, avg(gap_ms) AS mean_gap_ms
FROM moves
WHERE from_url IS NOT NULL
GROUP BY ALL
