-- Per rule, group values, period p >= 60 s and whole minute E: sums of the
-- pairs whose minute m has max(E - p, E - 3600 s) <= m < E, stamped E - p.
WITH pairs AS (SELECT * FROM {{counted_rule_pairs}} p),
expanded AS (
    SELECT rule_id, dim_values, minute_ms, rt, count, success_count, unnest(periods) AS period
    FROM pairs
)
SELECT rule_id, dim_values, period, minute_ms + j * 60000 - period * 1000 AS start_ms,
       sum(rt) AS rt, sum(count)::BIGINT AS count, sum(success_count)::BIGINT AS success_count
FROM expanded CROSS JOIN range(1, 61) t(j)
WHERE period >= 60 AND j * 60 <= period
GROUP BY ALL
