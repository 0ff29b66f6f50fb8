WITH records AS (
    SELECT DISTINCT partition_no, log_offset, record_value, record_time FROM topic_log WHERE topic = 'clicks'
), parsed AS (
    SELECT *, try_cast(try(decode(record_value)) AS JSON) AS payload FROM records
)
SELECT partition_no, log_offset,
       payload ->> 'click_id' AS click_id,
       CASE WHEN json_type(payload, 'user_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(payload ->> 'user_id' AS BIGINT) END AS user_id,
       payload ->> 'url' AS url,
       record_time AS event_time
FROM parsed
WHERE json_type(payload) = 'OBJECT'
