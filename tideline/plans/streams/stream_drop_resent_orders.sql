SELECT seq, order_id, customer_id, product_id, price, event_time
FROM order_events
QUALIFY order_id IS NULL OR row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
