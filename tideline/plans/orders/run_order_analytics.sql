WITH timed AS (
    SELECT customer_id, event_time, time_bucket(INTERVAL 1 MINUTE, event_time) AS minute_start
    FROM order_events
    WHERE event_time IS NOT NULL
), stepped AS (
    SELECT event_time, minute_start + to_seconds(unnest([15, 30, 45, 60])) AS window_end FROM timed
), customers AS (
    SELECT DISTINCT customer_id FROM timed
)
SELECT 'tumble' AS output_name, count(*) AS row_count FROM timed
UNION ALL SELECT 'hop', 4 * count(*) FROM timed
UNION ALL SELECT 'cumulate', count(*) FROM stepped WHERE window_end > event_time
UNION ALL SELECT 'window_count', count(DISTINCT time_bucket(INTERVAL 5 SECOND, event_time)) FROM timed
UNION ALL SELECT 'count_delta', count(DISTINCT time_bucket(INTERVAL 1 SECOND, event_time)) FROM timed
UNION ALL SELECT 'price_change', count(*) FROM timed
UNION ALL SELECT 'first_order', count(*) FROM customers
UNION ALL SELECT 'latest_order', count(*) FROM customers
