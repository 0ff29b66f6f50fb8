SELECT seq, customer_id, product_id, event_time,
       time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end,
       window_end - INTERVAL 1 MILLISECOND AS window_time
FROM order_events
WHERE event_time IS NOT NULL
