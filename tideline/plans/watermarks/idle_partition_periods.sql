WITH declared AS (
    SELECT DISTINCT partition_no FROM topic_partitions WHERE topic = 'keyed_clicks'
), clicks AS (
    SELECT * FROM keyed_clicks SEMI JOIN declared USING (partition_no)
), marks AS (
    SELECT partition_no, arrival_time AS mark FROM clicks
    UNION
    SELECT partition_no, (SELECT min(arrival_time) FROM clicks) FROM declared
), silences AS (
    SELECT *, lead(mark) OVER (PARTITION BY partition_no ORDER BY mark) AS next_mark,
           epoch_ms(coalesce(next_mark, (SELECT max(arrival_time) FROM clicks))) - epoch_ms(mark) AS silence_ms
    FROM marks
)
SELECT timeout_seconds, partition_no, mark + to_seconds(timeout_seconds) AS idle_from, next_mark AS idle_until
FROM (SELECT *, CAST(unnest([10, 60]) AS BIGINT) AS timeout_seconds FROM silences)
WHERE silence_ms >= 1000 * timeout_seconds
