SELECT seq, row_number() OVER (ORDER BY event_time NULLS FIRST, seq) AS sort_position, user_id, url, event_time
FROM click_events
