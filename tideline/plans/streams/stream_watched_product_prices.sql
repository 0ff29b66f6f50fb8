WITH timed AS (
    SELECT *, time_bucket(INTERVAL '1 hour', arrival_time) AS batch_hour FROM order_events WHERE event_time IS NOT NULL
), reached AS (
    SELECT batch_hour, max(max(event_time)) OVER (ORDER BY batch_hour) - INTERVAL 5 SECOND AS next_wm
    FROM timed
    GROUP BY batch_hour
), batches AS (
    SELECT *, lag(next_wm) OVER (ORDER BY batch_hour) AS wm FROM reached
), watched AS (
    SELECT seq, event_time, product_id, price, lag(price) OVER (ORDER BY event_time, seq) AS previous_price,
           (SELECT min(next_wm) FROM reached WHERE next_wm >= event_time) AS released_wm
    FROM timed JOIN batches USING (batch_hour)
    WHERE product_id = '1000' AND (wm IS NULL OR event_time > wm)
)
SELECT seq, event_time, product_id, price, previous_price, price - previous_price AS diff,
       price - coalesce(previous_price, 0) AS diff_default, released_wm
FROM watched
WHERE released_wm IS NOT NULL
