SELECT seq, event_time, product_id, price,
       lag(price) OVER (PARTITION BY product_id ORDER BY event_time, seq) AS previous_price,
       price - previous_price AS diff,
       price - coalesce(previous_price, 0) AS diff_default
FROM order_events
WHERE event_time IS NOT NULL
