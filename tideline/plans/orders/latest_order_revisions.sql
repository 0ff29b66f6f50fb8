WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_time, seq) AS recency
    FROM order_events
    WHERE event_time IS NOT NULL
), shown AS (
    SELECT * FROM ranked QUALIFY recency = max(recency) OVER (PARTITION BY customer_id ORDER BY seq)
)
SELECT seq, order_id, customer_id, product_id, price, event_time,
       lag(seq) OVER (PARTITION BY customer_id ORDER BY seq) AS replaced_seq
FROM shown
