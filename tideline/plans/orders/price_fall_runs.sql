WITH flagged AS (
    SELECT *, (price < lag(price) OVER (PARTITION BY product_id ORDER BY event_time, seq)) IS NOT TRUE AS starts_run
    FROM order_events
    WHERE product_id IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY product_id ORDER BY event_time, seq) AS run_no
    FROM flagged
)
SELECT first(seq ORDER BY event_time, seq) AS start_seq, product_id,
       min(event_time) AS start_time, max(event_time) AS end_time,
       max(price) AS start_price, min(price) AS end_price, count(*) - 1 AS fall_count
FROM numbered
GROUP BY product_id, run_no
HAVING count(*) >= 3
