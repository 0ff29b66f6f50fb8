WITH sources AS (
    SELECT 'order_events' AS source_name, event_time, arrival_time FROM order_events
    UNION ALL SELECT 'click_events', event_time, arrival_time FROM click_events
    UNION ALL SELECT 'keyed_clicks', event_time, arrival_time FROM keyed_clicks
    UNION ALL SELECT 'shifted_clicks', event_time, arrival_time FROM shifted_clicks
), needs AS (
    SELECT source_name, greatest(0, 1 - epoch_ms(event_time) + epoch_ms(max(event_time) OVER (
        PARTITION BY source_name
        ORDER BY time_bucket(INTERVAL '200 milliseconds', arrival_time)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MILLISECOND PRECEDING
    ))) AS needed_ms
    FROM sources
    WHERE event_time IS NOT NULL
), covered AS (
    SELECT *, count(*) OVER (PARTITION BY source_name) AS event_count,
           count(*) OVER (PARTITION BY source_name ORDER BY needed_ms) AS on_time
    FROM needs
)
SELECT source_name, target_per_mille, event_count, min(needed_ms) AS delay_ms, event_count - min(on_time) AS late_events
FROM (SELECT *, CAST(unnest([900, 990, 999, 1000]) AS BIGINT) AS target_per_mille FROM covered)
WHERE 1000 * on_time >= target_per_mille * event_count
GROUP BY source_name, target_per_mille, event_count
