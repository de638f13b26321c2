-- Accepted timed lines with the event time as a timestamp.
SELECT line_id, uid, make_timestamp(ts_ms * 1000) AS ts, data FROM {{timed_line_parse}} p
