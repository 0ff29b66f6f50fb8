WITH records AS (
    SELECT DISTINCT partition_no, log_offset, record_value, record_time FROM topic_log WHERE topic = 'orders'
), parsed AS (
    SELECT *, try_cast(try(decode(record_value)) AS JSON) AS payload FROM records
), typed AS (
    SELECT *,
           nullif(json_type(payload, 'order_id'), 'NULL') AS order_type,
           nullif(json_type(payload, 'customer_id'), 'NULL') AS customer_type,
           nullif(json_type(payload, 'product_id'), 'NULL') AS product_type,
           nullif(json_type(payload, 'price'), 'NULL') AS price_type,
           try_cast(payload ->> 'customer_id' AS BIGINT) AS customer_id
    FROM parsed
)
SELECT partition_no, log_offset,
       CASE WHEN coalesce(octet_length(record_value), 0) = 0 THEN 'no_value'
            WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN order_type <> 'VARCHAR' OR product_type <> 'VARCHAR'
              OR customer_type NOT IN ('BIGINT', 'UBIGINT') OR (customer_type IS NOT NULL AND customer_id IS NULL)
              OR price_type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'wrong_type'
            WHEN order_type IS NULL OR customer_type IS NULL OR product_type IS NULL OR price_type IS NULL
            THEN 'missing_field'
            WHEN record_time IS NULL THEN 'no_time'
            ELSE 'ok' END AS verdict
FROM typed
