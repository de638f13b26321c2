-- The text lines as they are.
SELECT line_id, arrival_ts, line FROM socket_lines
