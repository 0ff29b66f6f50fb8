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
           coalesce(max(arrived) OVER so_far, (SELECT min(arrival_time) FROM clicks)) AS last_heard
    FROM grid
    LEFT JOIN arrivals USING (check_time, partition_no)
    WINDOW so_far AS (PARTITION BY partition_no ORDER BY check_time)
), judged AS (
    SELECT *, timeout_seconds > 0 AND last_heard + to_seconds(timeout_seconds) <= check_time AS is_idle
    FROM (SELECT *, CAST(60 AS BIGINT) AS timeout_seconds FROM standings)
), candidates AS (
    SELECT timeout_seconds, check_time, count(*) FILTER (is_idle) AS idle_partitions,
           first(reached ORDER BY reached NULLS FIRST) FILTER (NOT is_idle) - INTERVAL 5 SECOND AS candidate
    FROM judged
    GROUP BY ALL
), checks AS (
    SELECT * EXCLUDE (candidate), max(candidate) OVER (PARTITION BY timeout_seconds ORDER BY check_time) AS wm
    FROM candidates
)
SELECT seq, row_number() OVER (ORDER BY event_time, seq) AS sort_position, user_id, url, event_time, wm
FROM clicks
ASOF LEFT JOIN checks ON arrival_time >= check_time
WHERE event_time <= (SELECT max(wm) FROM checks) AND (wm IS NULL OR event_time > wm)
