-- Lines equal to "23", recoded, counted per 5-second arrival window.
WITH w AS (SELECT (floor(epoch_us(arrival_ts) / 5000000) * 5000000)::BIGINT AS s FROM socket_lines WHERE line = '23')
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end, '123+++++' AS word,
       count(*)::BIGINT AS count
FROM w GROUP BY ALL
