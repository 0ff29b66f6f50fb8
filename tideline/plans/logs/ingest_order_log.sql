WITH records AS (
    SELECT DISTINCT partition_no, log_offset, record_value, record_time FROM topic_log WHERE topic = 'orders'
), parsed AS (
    SELECT *, try_cast(try(decode(record_value)) AS JSON) AS payload FROM records
)
SELECT partition_no, log_offset,
       payload ->> 'order_id' AS order_id,
       CASE WHEN json_type(payload, 'customer_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(payload ->> 'customer_id' AS BIGINT) END AS customer_id,
       payload ->> 'product_id' AS product_id,
       CASE WHEN json_type(payload, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(payload ->> 'price' AS DOUBLE) END AS price,
       record_time AS event_time
FROM parsed
WHERE json_type(payload) = 'OBJECT'
