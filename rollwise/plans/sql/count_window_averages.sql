-- Per key in seq order (nulls skipped), each full group of three values
-- and its sum divided by three, truncated toward zero.
WITH v AS (
    SELECT key, seq, value, row_number() OVER (PARTITION BY key ORDER BY seq) - 1 AS pos
    FROM keyed_values WHERE value IS NOT NULL
),
g AS (SELECT key, pos // 3 AS group_no, count(*) AS n, sum(value) AS s, max(seq) AS last_seq FROM v GROUP BY ALL)
SELECT key, group_no::BIGINT AS group_no, last_seq,
       (CASE WHEN s >= 0 THEN s // 3 ELSE -((-s) // 3) END)::BIGINT AS average
FROM g WHERE n = 3
