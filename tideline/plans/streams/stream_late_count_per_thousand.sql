WITH tagged AS (
    SELECT event_time, (row_number() OVER (ORDER BY arrival_time, seq) - 1) // 1000 + 1 AS block_no,
           max(event_time) OVER (
               ORDER BY time_bucket(INTERVAL '1 hour', arrival_time)
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MILLISECOND PRECEDING
           ) - INTERVAL 1 SECOND AS wm
    FROM shifted_clicks
)
SELECT block_no, count(*) AS late_events FROM tagged WHERE event_time <= wm GROUP BY block_no
