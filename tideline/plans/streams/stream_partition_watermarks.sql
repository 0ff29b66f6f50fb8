WITH sources AS (
    SELECT 'orders' AS topic, partition_no, seq, event_time FROM order_events
    UNION ALL SELECT 'clicks', partition_no, seq, event_time FROM click_events
    UNION ALL SELECT 'keyed_clicks', partition_no, seq, event_time FROM keyed_clicks
), progress AS (
    SELECT topic, partition_no, count(seq) AS row_count, max(event_time) - INTERVAL 5 SECOND AS partition_wm
    FROM (SELECT DISTINCT * FROM topic_partitions WHERE topic IN ('orders', 'clicks', 'keyed_clicks'))
    LEFT JOIN sources USING (topic, partition_no)
    GROUP BY ALL
)
SELECT *, first(partition_wm) OVER slowest_first AS topic_wm, row_number() OVER slowest_first = 1 AS is_slowest
FROM progress
WINDOW slowest_first AS (PARTITION BY topic ORDER BY partition_wm NULLS FIRST, partition_no)
