-- Accepted timed lines with the watermark: largest earlier time minus 60 s.
SELECT line_id, make_timestamp(ts_ms * 1000) AS ts,
       make_timestamp((max(ts_ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000) * 1000) AS watermark
FROM {{timed_line_parse}} p
