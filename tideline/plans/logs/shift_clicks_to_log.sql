SELECT seq AS log_offset, user_id, url,
       event_time + to_seconds(CAST('0x' || left(md5(CAST(seq AS VARCHAR)), 8) AS BIGINT) % 6) AS event_time
FROM click_events
