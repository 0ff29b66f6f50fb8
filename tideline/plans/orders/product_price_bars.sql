WITH bars AS (
    SELECT product_id, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
           first(price ORDER BY event_time, seq) AS open_price, max(price) AS high_price, min(price) AS low_price,
           last(price ORDER BY event_time, seq) AS close_price, count(*) AS order_count
    FROM order_events
    WHERE product_id IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, close_price - lag(close_price) OVER (PARTITION BY product_id ORDER BY window_start) AS close_change
FROM bars
