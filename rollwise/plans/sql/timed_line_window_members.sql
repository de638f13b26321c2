-- Per uid and 10 s event-time window, the sorted member times.
WITH w AS (SELECT uid, (floor(ts_ms / 10000) * 10000)::BIGINT AS s, ts_ms FROM {{timed_line_parse}} p)
SELECT uid, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       list(ts_ms ORDER BY ts_ms) AS members
FROM w GROUP BY uid, s
