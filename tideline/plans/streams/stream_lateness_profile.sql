WITH marked AS (
    SELECT event_time, time_bucket(INTERVAL 1 HOUR, arrival_time) AS batch_hour, max(event_time) OVER (
        ORDER BY time_bucket(INTERVAL 1 HOUR, arrival_time)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MILLISECOND PRECEDING
    ) AS high_mark
    FROM shifted_clicks
)
SELECT batch_hour, delay_ms, count(*) AS row_count,
       count(*) FILTER (event_time <= high_mark - to_milliseconds(delay_ms)) AS late_count
FROM (SELECT *, unnest([0, 1000, 5000, 60000, 600000])::BIGINT AS delay_ms FROM marked)
GROUP BY batch_hour, delay_ms
