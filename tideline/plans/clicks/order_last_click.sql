SELECT bought.seq, bought.customer_id, bought.event_time, click.seq AS click_seq, click.url,
       epoch_ms(bought.event_time) - epoch_ms(click.event_time) AS gap_ms
FROM order_events AS bought
LEFT JOIN click_events AS click
       ON click.user_id = bought.customer_id
      AND epoch_ms(click.event_time) BETWEEN epoch_ms(bought.event_time) - 600000 AND epoch_ms(bought.event_time)
QUALIFY row_number() OVER (PARTITION BY bought.seq ORDER BY click.event_time DESC, click.seq DESC) = 1
