-- Records whose switch poll in force at ts_sec (latest fetched_at at or
-- before it) is exactly "0" or "1".
WITH spans AS (
    SELECT fetched_at, lead(fetched_at) OVER (ORDER BY fetched_at, poll_id) AS valid_to, config FROM gate_configs
)
SELECT r.arrival_seq, r.biz_name, r.biz_id, r.ts_sec, r.attr, r.data
FROM biz_records r JOIN spans s
  ON s.fetched_at <= to_timestamp(r.ts_sec) AND (s.valid_to IS NULL OR to_timestamp(r.ts_sec) < s.valid_to)
WHERE s.config IN ('0', '1')
