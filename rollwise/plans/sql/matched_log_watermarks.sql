-- Matched logs in event_id order with the watermark (largest earlier
-- matched event time minus 60 s) and whether their minute had closed.
WITH m AS (SELECT DISTINCT event_id, date_time FROM {{counted_rule_pairs}} p),
w AS (
    SELECT event_id, date_time,
           max(epoch_us(date_time)) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000000 AS wm_us
    FROM m
)
SELECT event_id, date_time, make_timestamp(wm_us) AS watermark,
       coalesce((floor(epoch_ms(date_time) / 60000) * 60000 + 60000) * 1000 <= wm_us, FALSE) AS is_late
FROM w
