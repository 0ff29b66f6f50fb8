SELECT seq, order_id, customer_id, product_id, price, event_time AS order_time
FROM order_events
WHERE product_id = '1000'
