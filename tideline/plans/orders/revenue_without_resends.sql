WITH kept AS (
    SELECT *, count(*) OVER copies - 1 AS resends
    FROM order_events
    WHERE event_time IS NOT NULL
    WINDOW copies AS (PARTITION BY order_id, CASE WHEN order_id IS NULL THEN seq END)
    QUALIFY row_number() OVER (copies ORDER BY event_time, seq) = 1
)
SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
       count(*) AS order_count, sum(price) AS revenue, CAST(sum(resends) AS BIGINT) AS resend_count
FROM kept
GROUP BY ALL
