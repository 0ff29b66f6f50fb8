WITH clicks AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, count(*) AS viewed FROM click_events GROUP BY ALL
), sales AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, count(*) AS sold, sum(price) AS revenue
    FROM order_events
    GROUP BY ALL
)
SELECT window_start, coalesce(viewed, 0) AS click_count, coalesce(sold, 0) AS order_count, revenue,
       coalesce(sold, 0) / viewed AS orders_per_click
FROM clicks
FULL JOIN sales USING (window_start)
WHERE window_start + INTERVAL 1 MINUTE <= (SELECT max(event_time) - INTERVAL 5 SECOND FROM click_events)
  AND window_start + INTERVAL 1 MINUTE <= (SELECT max(event_time) - INTERVAL 5 SECOND FROM order_events)
