SELECT time_bucket(INTERVAL 5 SECOND, event_time) AS window_start,
       time_bucket(INTERVAL 5 SECOND, event_time) + INTERVAL 5 SECOND AS window_end,
       count(*) AS order_count
FROM order_events
WHERE event_time IS NOT NULL
GROUP BY ALL
