WITH records AS (
    SELECT *, unnest([1, 10, 100, 1000])::BIGINT AS offsets_per_tick
    FROM (SELECT DISTINCT topic, partition_no, log_offset, record_time FROM topic_log)
    WHERE topic IN ('orders', 'clicks', 'keyed_clicks', 'shifted_clicks')
), tagged AS (
    SELECT *, max(record_time) OVER (
        PARTITION BY topic, partition_no, offsets_per_tick ORDER BY floor(log_offset / offsets_per_tick)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - to_seconds(if(topic = 'shifted_clicks', 1, 5)) AS wm
    FROM records
)
SELECT topic, offsets_per_tick, count(*) AS total_records, count(*) FILTER (record_time <= wm) AS late_records,
       100 * late_records / total_records AS late_percent
FROM tagged
GROUP BY topic, offsets_per_tick
