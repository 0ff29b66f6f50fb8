WITH batched AS (
    SELECT *, dense_rank() OVER (ORDER BY time_bucket(INTERVAL 1 HOUR, arrival_time)) AS batch_no FROM order_events
), additions AS (
    SELECT batch_no, time_bucket(INTERVAL 5 SECOND, event_time) AS window_start, count(*) AS added
    FROM batched
    WHERE event_time IS NOT NULL
    GROUP BY ALL
), counts AS (
    SELECT *, (sum(added) OVER (PARTITION BY window_start ORDER BY batch_no))::BIGINT AS order_count FROM additions
)
SELECT batch_no, if(order_count = added, 'insert', 'update_after') AS change, window_start, order_count FROM counts
UNION ALL
SELECT batch_no, 'update_before', window_start, order_count - added FROM counts WHERE order_count > added
