WITH timed AS (
    SELECT product_id, event_time, time_bucket(INTERVAL '200 milliseconds', arrival_time) AS tick_start
    FROM order_events
    WHERE event_time IS NOT NULL
), steps AS (
    SELECT wm, min(tick_start) AS reached_in
    FROM (SELECT tick_start, max(event_time) OVER (ORDER BY tick_start) - INTERVAL 5 SECOND AS wm FROM timed)
    GROUP BY wm
), entries AS (
    SELECT product_id, time_bucket(INTERVAL 15 SECOND, event_time) + to_seconds(ahead) AS window_end,
           min(tick_start) AS added_in
    FROM (SELECT *, unnest([15, 30, 45, 60]) AS ahead FROM timed)
    GROUP BY ALL
), changes AS (
    SELECT added_in AS tick_start, 1 AS added, 1 AS held FROM entries
    UNION ALL
    SELECT greatest(added_in, reached_in), 0, -1 FROM entries ASOF JOIN steps ON window_end <= wm
), sizes AS (
    SELECT tick_start, sum(held) OVER so_far AS held, sum(added) OVER so_far AS added
    FROM changes
    WINDOW so_far AS (ORDER BY tick_start)
)
SELECT time_bucket(INTERVAL 1 MINUTE, tick_start) AS arrival_minute,
       CAST(max(held) AS BIGINT) AS final_entries, CAST(max(added) AS BIGINT) AS updating_entries
FROM sizes
GROUP BY ALL
