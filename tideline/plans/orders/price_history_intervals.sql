WITH flagged AS (
    SELECT *, (price = lag(price) OVER (PARTITION BY product_id ORDER BY event_time, seq)) IS NOT TRUE AS starts_run
    FROM order_events
    WHERE product_id IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY product_id ORDER BY event_time, seq) AS run_no
    FROM flagged
)
SELECT product_id, run_no AS version_no, min(price) AS price, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY product_id ORDER BY run_no) AS valid_to,
       count(*) AS order_count
FROM numbered
GROUP BY product_id, run_no
