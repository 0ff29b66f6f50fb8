WITH keys AS (
    SELECT topic, record_key, count(*) AS records, count(DISTINCT partition_no) > 1 AS is_split
    FROM (SELECT DISTINCT topic, partition_no, log_offset, record_key FROM topic_log WHERE record_key IS NOT NULL)
    GROUP BY topic, record_key
)
SELECT topic, count(*) AS key_count, sum(records)::BIGINT AS keyed_records, max(records) AS largest_key_records,
       count(*) FILTER (is_split) AS split_keys, coalesce(sum(records) FILTER (is_split), 0)::BIGINT AS split_records
FROM keys
GROUP BY topic
