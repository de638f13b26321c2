-- Per user in (ts, event_id) order, full groups of three of round(value * 100).
WITH v AS (
    SELECT user_id, round(value * 100)::BIGINT AS v,
           row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) - 1 AS pos
    FROM events WHERE value IS NOT NULL
),
g AS (SELECT user_id, pos // 3 AS group_no, count(*) AS n, sum(v) AS s FROM v GROUP BY ALL)
SELECT user_id, group_no::BIGINT AS group_no,
       (CASE WHEN s >= 0 THEN s // 3 ELSE -((-s) // 3) END)::BIGINT AS average
FROM g WHERE n = 3
