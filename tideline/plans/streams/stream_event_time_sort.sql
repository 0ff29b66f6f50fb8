SELECT seq, row_number() OVER (ORDER BY event_time, seq) AS sort_position, user_id, url, event_time
FROM click_events
WHERE event_time <= (SELECT max(event_time) - INTERVAL 5 SECOND FROM click_events)
