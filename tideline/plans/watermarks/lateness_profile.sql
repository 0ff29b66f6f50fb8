WITH marked AS (
    SELECT tick_ms, event_time, max(event_time) OVER (
        PARTITION BY tick_ms
        ORDER BY time_bucket(to_milliseconds(tick_ms), arrival_time)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MILLISECOND PRECEDING
    ) AS high_mark
    FROM (SELECT *, CAST(unnest([200, 800, 200000]) AS BIGINT) AS tick_ms FROM shifted_clicks)
)
SELECT delay_seconds, tick_ms, count(*) AS total_events,
       count(*) FILTER (event_time <= high_mark - to_seconds(delay_seconds)) AS late_events,
       100 * late_events / total_events AS late_percent
FROM (SELECT *, CAST(unnest([0, 1, 3, 5, 30]) AS BIGINT) AS delay_seconds FROM marked)
GROUP BY delay_seconds, tick_ms
