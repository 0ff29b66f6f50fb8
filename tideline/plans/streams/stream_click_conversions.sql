SELECT c.seq, c.user_id, c.url, c.event_time, count(o.seq) AS order_count,
       first(o.seq ORDER BY o.event_time, o.seq) AS order_seq,
       epoch_ms(min(o.event_time)) - epoch_ms(c.event_time) AS wait_ms
FROM click_events c
LEFT JOIN order_events o
    ON o.customer_id = c.user_id AND o.event_time >= c.event_time AND o.event_time < c.event_time + INTERVAL 10 MINUTE
WHERE c.event_time + INTERVAL 10 MINUTE <= (SELECT max(event_time) - INTERVAL 5 SECOND FROM click_events)
  AND c.event_time + INTERVAL 10 MINUTE <= (SELECT max(event_time) - INTERVAL 5 SECOND FROM order_events)
GROUP BY c.seq, c.user_id, c.url, c.event_time
