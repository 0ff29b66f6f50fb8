WITH starts AS (
    SELECT reader_group, topic, partition_no, arg_max(next_offset, commit_no) AS start_offset
    FROM reader_commits
    GROUP BY ALL
), followed AS (
    SELECT DISTINCT reader_group, topic FROM reader_commits
), seen AS (
    SELECT *, start_offset IS NULL OR log_offset >= start_offset AS is_unread
    FROM followed
    JOIN topic_partitions USING (topic)
    LEFT JOIN starts USING (reader_group, topic, partition_no)
    LEFT JOIN topic_log USING (topic, partition_no)
)
SELECT reader_group, topic, partition_no, start_offset,
       count(DISTINCT log_offset) FILTER (is_unread) AS unread_records,
       epoch_ms(max(record_time)) - epoch_ms(min(record_time) FILTER (is_unread)) AS lag_ms
FROM seen
GROUP BY ALL
