SELECT DISTINCT 'clicks_copy' AS topic, partition_no, log_offset, record_key, record_value, record_time AS event_time
FROM topic_log
WHERE topic_log.topic = 'clicks'
