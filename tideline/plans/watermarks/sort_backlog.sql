WITH timed AS (
    SELECT event_time, tick_start, max(event_time) OVER (ORDER BY tick_start) AS high_mark
    FROM (SELECT *, time_bucket(INTERVAL '200 milliseconds', arrival_time) AS tick_start FROM click_events)
    WHERE event_time IS NOT NULL
), steps AS (
    SELECT high_mark, min(tick_start) AS reached_in FROM timed GROUP BY ALL
), stays AS (
    SELECT delay_seconds, tick_start, reached_in
    FROM (SELECT event_time, tick_start, CAST(unnest([1, 5, 60]) AS BIGINT) AS delay_seconds FROM timed)
    ASOF LEFT JOIN steps ON event_time + to_seconds(delay_seconds) <= high_mark
), changes AS (
    SELECT delay_seconds, tick_start, 1 AS change FROM stays
    UNION ALL
    SELECT delay_seconds, greatest(tick_start, reached_in), -1 FROM stays WHERE reached_in IS NOT NULL
), queue AS (
    SELECT *, CAST(sum(change) OVER (PARTITION BY delay_seconds ORDER BY tick_start) AS BIGINT) AS waiting FROM changes
)
SELECT delay_seconds, time_bucket(INTERVAL 1 MINUTE, tick_start) AS arrival_minute,
       max(waiting) AS peak_waiting, arg_max(waiting, tick_start) AS last_waiting
FROM queue
GROUP BY ALL
