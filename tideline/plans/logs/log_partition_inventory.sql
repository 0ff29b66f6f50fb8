WITH records AS (
    SELECT topic, partition_no, log_offset, record_value, record_time, count(*) - 1 AS copies
    FROM topic_log
    GROUP BY ALL
), declared AS (
    SELECT DISTINCT topic, partition_no, true AS listed FROM topic_partitions
)
SELECT topic, partition_no, listed IS NOT NULL AS is_declared,
       count(log_offset) AS record_count, CAST(coalesce(sum(copies), 0) AS BIGINT) AS copy_count,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       min(record_time) AS min_event_time, max(record_time) AS max_event_time,
       CAST(coalesce(sum(octet_length(record_value)), 0) AS BIGINT) AS value_bytes
FROM declared
FULL JOIN records USING (topic, partition_no)
GROUP BY ALL
