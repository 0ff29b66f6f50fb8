WITH batched AS (
    SELECT *, dense_rank() OVER (ORDER BY time_bucket(INTERVAL 1 HOUR, arrival_time)) AS batch_no FROM order_events
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_time, seq) AS recency
    FROM batched
    WHERE event_time IS NOT NULL
), winners AS (
    SELECT * FROM ranked QUALIFY recency = max(recency) OVER (PARTITION BY customer_id ORDER BY batch_no)
), reigns AS (
    SELECT *, row_number() OVER buyer = 1 AS is_first, lead(batch_no) OVER buyer AS replaced_in
    FROM winners
    WINDOW buyer AS (PARTITION BY customer_id ORDER BY batch_no)
)
SELECT batch_no, if(is_first, 'insert', 'update_after') AS change,
       customer_id, seq, order_id, product_id, price, event_time
FROM reigns
UNION ALL
SELECT replaced_in, 'update_before', customer_id, seq, order_id, product_id, price, event_time
FROM reigns
WHERE replaced_in IS NOT NULL
