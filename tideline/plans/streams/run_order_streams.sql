WITH records AS (
    SELECT DISTINCT partition_no, log_offset, record_value, record_time AS event_time
    FROM topic_log
    WHERE topic = 'orders' AND record_time IS NOT NULL
), parsed AS (
    SELECT *, try_cast(try(decode(record_value)) AS JSON) AS payload FROM records
), sound AS (
    SELECT partition_no, log_offset, event_time, time_bucket(INTERVAL 5 SECOND, event_time) AS window_start,
           CASE WHEN json_type(payload, 'customer_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(payload ->> 'customer_id' AS BIGINT) END AS customer_id,
           payload ->> 'product_id' AS product_id,
           CASE WHEN json_type(payload, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(payload ->> 'price' AS DOUBLE) END AS price,
           max(event_time) OVER () - INTERVAL 5 SECOND AS wm,
           row_number() OVER (ORDER BY event_time, log_offset, partition_no) AS place
    FROM parsed
    WHERE json_type(payload) = 'OBJECT'
), amounts AS (
    SELECT 'updating_count' AS output_name, CAST(count(*) AS DOUBLE) AS amount FROM sound GROUP BY window_start
    UNION ALL
    SELECT 'final_count', count(*) FROM sound WHERE window_start + INTERVAL 5 SECOND <= wm GROUP BY window_start
    UNION ALL
    SELECT 'price_change', abs(price - lag(price) OVER (PARTITION BY product_id ORDER BY place))
    FROM sound
    WHERE event_time <= wm
    UNION ALL
    SELECT 'first_order', first(price ORDER BY place) FROM sound GROUP BY customer_id
    UNION ALL
    SELECT 'latest_order', last(price ORDER BY place) FROM sound GROUP BY customer_id
), outputs AS (
    SELECT unnest(['updating_count', 'final_count', 'price_change', 'first_order', 'latest_order']) AS output_name
)
SELECT output_name, count(amounts.output_name) AS row_count, coalesce(sum(amount), 0) AS control_total
FROM outputs LEFT JOIN amounts USING (output_name)
GROUP BY output_name
