-- Accepted timed lines with their 10 s window and whether it had closed.
WITH w AS (
    SELECT line_id, (floor(ts_ms / 10000) * 10000)::BIGINT AS s,
           max(ts_ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000 AS wm
    FROM {{timed_line_parse}} p
)
SELECT line_id, make_timestamp(s * 1000) AS window_start, coalesce(s + 10000 <= wm, FALSE) AS is_late FROM w
