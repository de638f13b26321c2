-- Per key in seq order (nulls skipped), the values between markers (1),
-- emitted by the closing marker as "v1 v2 ... " with their count.
WITH v AS (SELECT key, seq, value, value = 1 AS m FROM keyed_values WHERE value IS NOT NULL),
c AS (
    SELECT *, coalesce(sum(m::INTEGER) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
    FROM v
),
markers AS (SELECT key, seg, seq AS marker_seq FROM c WHERE m),
segs AS (
    SELECT key, seg, string_agg(value::VARCHAR || ' ', '' ORDER BY seq) AS text, count(*)::BIGINT AS count
    FROM c WHERE NOT m GROUP BY ALL
)
SELECT key, marker_seq, text, count FROM markers JOIN segs USING (key, seg)
