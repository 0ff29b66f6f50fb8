WITH additions AS (
    SELECT time_bucket(INTERVAL 5 SECOND, event_time) AS window_start,
           time_bucket(INTERVAL '200 milliseconds', arrival_time) AS tick_start,
           count(*) AS added
    FROM order_events
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT window_start, tick_start,
       row_number() OVER ticks AS revision_no,
       CAST(sum(added) OVER (ticks ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS BIGINT) AS previous_count,
       CAST(sum(added) OVER ticks AS BIGINT) AS order_count
FROM additions
WINDOW ticks AS (PARTITION BY window_start ORDER BY tick_start)
