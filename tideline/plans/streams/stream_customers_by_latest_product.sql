WITH latest AS (
    SELECT *
    FROM order_events
    WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_time DESC, seq DESC) = 1
)
SELECT product_id, count(*) AS customer_count, sum(price) AS revenue FROM latest GROUP BY ALL
