WITH additions AS (
    SELECT product_id, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
           time_bucket(INTERVAL 1 HOUR, arrival_time) AS load_hour, count(*) AS orders, sum(price) AS amount
    FROM order_events
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT product_id, window_start, CAST(sum(orders) AS BIGINT) AS order_count, sum(amount) AS revenue,
       arg_min(orders, load_hour) AS first_count, count(*) - 1 AS corrections, max(load_hour) AS last_load
FROM additions
GROUP BY ALL
