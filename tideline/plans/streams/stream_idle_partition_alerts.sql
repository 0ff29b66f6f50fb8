WITH declared AS (
    SELECT DISTINCT partition_no FROM topic_partitions WHERE topic = 'keyed_clicks'
), clicks AS (
    SELECT * FROM keyed_clicks SEMI JOIN declared USING (partition_no)
), marks AS (
    SELECT partition_no, arrival_time AS mark FROM clicks
    UNION
    SELECT partition_no, (SELECT min(arrival_time) FROM keyed_clicks) FROM declared
), silences AS (
    SELECT *, lead(mark) OVER (PARTITION BY partition_no ORDER BY mark) AS next_mark,
           epoch_ms(coalesce(next_mark, (SELECT max(arrival_time) FROM keyed_clicks))) - epoch_ms(mark) AS silence_ms
    FROM marks
)
SELECT partition_no, 'idle' AS alert, mark + INTERVAL 60 SECOND AS alert_time FROM silences WHERE silence_ms >= 60000
UNION ALL
SELECT partition_no, 'resumed', next_mark FROM silences WHERE silence_ms >= 60000 AND next_mark IS NOT NULL
