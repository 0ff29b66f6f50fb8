SELECT seq, order_id, customer_id, product_id, price, event_time
FROM order_events
WHERE customer_id < 3005
