WITH records AS (
    SELECT DISTINCT partition_no, log_offset, record_value, record_time FROM topic_log WHERE topic = 'orders'
), parsed AS (
    SELECT *, try_cast(try(decode(record_value)) AS JSON) AS payload FROM records
), counted AS (
    SELECT record_time FROM parsed WHERE json_type(payload) = 'OBJECT'
), seconds AS (
    SELECT time_bucket(INTERVAL 1 SECOND, record_time) + INTERVAL 999 MILLISECOND AS window_time,
           count(*) AS order_count
    FROM counted
    WHERE window_time < (SELECT max(record_time) - INTERVAL 5 SECOND FROM counted)
    GROUP BY ALL
)
SELECT window_time, order_count,
       lag(order_count) OVER (ORDER BY window_time) AS previous_count,
       order_count - previous_count AS diff
FROM seconds
