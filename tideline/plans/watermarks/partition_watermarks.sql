WITH declared AS (
    SELECT DISTINCT partition_no FROM topic_partitions WHERE topic = 'clicks'
), clicks AS (
    SELECT * FROM click_events SEMI JOIN declared USING (partition_no)
), arrivals AS (
    SELECT partition_no, time_bucket(INTERVAL '200 milliseconds', arrival_time) AS tick_start, max(event_time) AS latest
    FROM clicks
    GROUP BY ALL
), grid AS (
    SELECT tick_start, unnest((SELECT list(partition_no) FROM declared)) AS partition_no
    FROM (SELECT DISTINCT tick_start FROM arrivals)
), marks AS (
    SELECT tick_start, partition_no, max(latest) OVER (
        PARTITION BY partition_no ORDER BY tick_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 5 SECOND AS mark
    FROM grid
    LEFT JOIN arrivals USING (tick_start, partition_no)
)
SELECT tick_start,
       CASE WHEN count(mark) = count(*) THEN min(mark) END AS wm,
       first(partition_no ORDER BY mark NULLS FIRST, partition_no) AS slowest_partition,
       epoch_ms(max(mark)) - epoch_ms(wm) AS skew_ms
FROM marks
GROUP BY tick_start
