WITH ranked AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, arrival_time) AS load_hour,
           row_number() OVER (PARTITION BY customer_id ORDER BY event_time, seq) AS recency
    FROM order_events
    WHERE event_time IS NOT NULL
), applied AS (
    SELECT * FROM ranked QUALIFY recency = max(recency) OVER (PARTITION BY customer_id ORDER BY load_hour)
)
SELECT customer_id, seq, order_id, product_id, price, event_time,
       min(load_hour) OVER buyer AS first_load, load_hour AS last_load, count(*) OVER buyer AS version_no
FROM applied
WINDOW buyer AS (PARTITION BY customer_id)
QUALIFY recency = max(recency) OVER buyer
