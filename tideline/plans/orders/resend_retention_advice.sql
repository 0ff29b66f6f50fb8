WITH resends AS (
    SELECT epoch_ms(arrival_time) - epoch_ms(lag(arrival_time) OVER (PARTITION BY order_id ORDER BY seq)) AS pause_ms
    FROM order_events
    WHERE order_id IS NOT NULL
    QUALIFY pause_ms IS NOT NULL
)
SELECT retention_seconds, count(*) AS resend_count,
       count(*) FILTER (pause_ms > retention_seconds * 1000) AS missed_count
FROM (SELECT pause_ms, CAST(unnest([1, 10, 60, 600, 3600, 86400]) AS BIGINT) AS retention_seconds FROM resends)
GROUP BY retention_seconds
