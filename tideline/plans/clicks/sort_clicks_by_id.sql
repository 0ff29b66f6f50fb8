SELECT seq, row_number() OVER (ORDER BY click_id NULLS FIRST, seq) AS sort_position, click_id, user_id, url, event_time
FROM click_events
