WITH starts AS (
    SELECT reader_group, topic, partition_no, arg_max(next_offset, commit_no) AS start_offset
    FROM reader_commits
    GROUP BY ALL
), followed AS (
    SELECT DISTINCT reader_group, topic FROM reader_commits
)
SELECT DISTINCT reader_group, topic, partition_no, log_offset, record_key, record_value, record_time AS event_time
FROM followed
JOIN topic_log USING (topic)
LEFT JOIN starts USING (reader_group, topic, partition_no)
WHERE start_offset IS NULL OR log_offset >= start_offset
