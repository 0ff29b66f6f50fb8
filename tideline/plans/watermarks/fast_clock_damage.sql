WITH timed AS (
    SELECT event_time, arrival_time, event_time > arrival_time + INTERVAL 5 SECOND AS is_fast
    FROM click_events
    WHERE event_time IS NOT NULL
), judged AS (
    SELECT *,
           event_time <= max(event_time) OVER earlier - INTERVAL 5 SECOND AS is_late,
           event_time <= max(event_time) FILTER (NOT is_fast) OVER earlier - INTERVAL 5 SECOND AS is_late_anyway
    FROM timed
    WINDOW earlier AS (
        ORDER BY time_bucket(INTERVAL '200 milliseconds', arrival_time)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MILLISECOND PRECEDING
    )
)
SELECT time_bucket(INTERVAL 1 MINUTE, arrival_time) AS arrival_minute, count(*) AS click_count,
       count(*) FILTER (is_fast) AS fast_count, count(*) FILTER (is_late) AS late_count,
       count(*) FILTER (NOT is_fast AND is_late AND is_late_anyway IS NOT TRUE) AS victim_count
FROM judged
GROUP BY ALL
