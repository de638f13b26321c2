-- Every record once per output it reaches: "gated" if the switch poll in force at
-- ts_sec is exactly "0" or "1", and its own route if biz_id is 1 or 2.
WITH spans AS (
    SELECT fetched_at, lead(fetched_at) OVER (ORDER BY fetched_at, poll_id) AS valid_to, config FROM gate_configs
)
SELECT r.arrival_seq, 'gated' AS output, r.biz_name, r.biz_id, r.ts_sec, r.attr, r.data
FROM biz_records r JOIN spans s
  ON s.fetched_at <= to_timestamp(r.ts_sec) AND (s.valid_to IS NULL OR to_timestamp(r.ts_sec) < s.valid_to)
WHERE s.config IN ('0', '1')
UNION ALL
SELECT arrival_seq, CAST(biz_id AS VARCHAR), biz_name, biz_id, ts_sec, attr, data FROM biz_records WHERE biz_id IN (1, 2)
