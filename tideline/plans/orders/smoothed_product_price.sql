WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT seq, product_id, event_time, price,
           row_number() OVER (PARTITION BY product_id ORDER BY event_time, seq) AS place
    FROM order_events
    WHERE product_id IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL
), smoothed AS (
    SELECT *, price AS smoothed_price FROM numbered WHERE place = 1
    UNION ALL
    SELECT numbered.*, 0.1 * numbered.price + 0.9 * smoothed.smoothed_price
    FROM smoothed
    JOIN numbered ON numbered.product_id = smoothed.product_id AND numbered.place = smoothed.place + 1
)
SELECT * EXCLUDE (place) FROM smoothed
