WITH batches AS (
    SELECT time_bucket(INTERVAL '1 hour', arrival_time) AS batch_hour, count(*) AS row_count,
           max(arrival_time) AS last_arrival, max(event_time) - INTERVAL 5 SECOND AS offered
    FROM order_events
    GROUP BY ALL
)
SELECT batch_hour, row_count, last_arrival,
       max(offered) OVER (ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
       max(offered) OVER (ORDER BY batch_hour) AS next_wm,
       epoch_ms(last_arrival) - epoch_ms(next_wm) AS lag_ms
FROM batches
