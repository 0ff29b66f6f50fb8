SELECT customer_id, seq, order_id, product_id, price, event_time, event_time AS order_time,
       row_number() OVER (PARTITION BY customer_id ORDER BY event_time, seq) AS row_num
FROM order_events
WHERE event_time IS NOT NULL
QUALIFY row_num = 1
