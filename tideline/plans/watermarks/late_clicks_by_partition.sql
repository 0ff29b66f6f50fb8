WITH declared AS (
    SELECT DISTINCT partition_no FROM topic_partitions WHERE topic = 'clicks'
), clicks AS (
    SELECT *, time_bucket(INTERVAL '200 milliseconds', arrival_time) AS tick_start
    FROM click_events SEMI JOIN declared USING (partition_no)
), arrivals AS (
    SELECT partition_no, tick_start, max(event_time) AS latest FROM clicks GROUP BY ALL
), grid AS (
    SELECT tick_start, unnest((SELECT list(partition_no) FROM declared)) AS partition_no
    FROM (SELECT DISTINCT tick_start FROM arrivals)
), marks AS (
    SELECT tick_start, max(latest) OVER (
        PARTITION BY partition_no ORDER BY tick_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 5 SECOND AS mark
    FROM grid
    LEFT JOIN arrivals USING (tick_start, partition_no)
), leads AS (
    SELECT tick_start, max(mark) AS fastest, CASE WHEN count(mark) = count(*) THEN min(mark) END AS slowest
    FROM marks
    GROUP BY tick_start
)
SELECT partition_no, count(*) AS click_count,
       count(*) FILTER (event_time <= fastest) AS late_by_fastest,
       count(*) FILTER (event_time <= slowest) AS late_by_slowest
FROM clicks
JOIN leads USING (tick_start)
GROUP BY partition_no
