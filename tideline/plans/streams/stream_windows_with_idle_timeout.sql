WITH declared AS (
    SELECT DISTINCT partition_no FROM topic_partitions WHERE topic = 'keyed_clicks'
), clicks AS (
    SELECT * FROM keyed_clicks SEMI JOIN declared USING (partition_no)
), arrivals AS (
    SELECT partition_no, time_bucket(INTERVAL 1 SECOND, arrival_time) + INTERVAL 1 SECOND AS check_time,
           max(arrival_time) AS arrived, max(event_time) AS latest
    FROM clicks
    GROUP BY ALL
), grid AS (
    SELECT check_time, unnest((SELECT list(partition_no) FROM declared)) AS partition_no
    FROM (SELECT DISTINCT check_time FROM arrivals)
), standings AS (
    SELECT check_time, max(latest) OVER so_far AS reached,
           coalesce(max(arrived) OVER so_far, (SELECT min(arrival_time) FROM clicks)) + INTERVAL 60 SECOND AS idle_from
    FROM grid
    LEFT JOIN arrivals USING (check_time, partition_no)
    WINDOW so_far AS (PARTITION BY partition_no ORDER BY check_time)
), candidates AS (
    SELECT check_time, first(reached ORDER BY reached NULLS FIRST) FILTER (check_time < idle_from) AS slowest
    FROM standings
    GROUP BY check_time
), checks AS (
    SELECT check_time, max(slowest) OVER (ORDER BY check_time) - INTERVAL 5 SECOND AS wm FROM candidates
), windowed AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
           window_start + INTERVAL 1 MINUTE AS window_end, wm
    FROM clicks
    ASOF LEFT JOIN checks ON arrival_time >= check_time
    WHERE event_time IS NOT NULL
)
SELECT window_start,
       count(*) FILTER (wm IS NULL OR window_end > wm) AS click_count,
       count(*) FILTER (window_end <= wm) AS diverted_count,
       coalesce(window_end <= (SELECT max(wm) FROM checks), false) AS is_closed
FROM windowed
GROUP BY window_start, window_end
