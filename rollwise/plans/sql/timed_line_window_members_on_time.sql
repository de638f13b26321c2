-- Window members per uid and 10 s window, late lines left out.
WITH w AS (
    SELECT uid, ts_ms, (floor(ts_ms / 10000) * 10000)::BIGINT AS s,
           max(ts_ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000 AS wm
    FROM {{timed_line_parse}} p
)
SELECT uid, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       list(ts_ms ORDER BY ts_ms) AS members
FROM w WHERE NOT coalesce(s + 10000 <= wm, FALSE)
GROUP BY uid, s
