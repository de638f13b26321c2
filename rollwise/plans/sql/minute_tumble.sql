-- Counted pairs summed per rule, group values and event minute.
SELECT rule_id, dim_values, minute_ms, sum(rt) AS rt, sum(count)::BIGINT AS count,
       sum(success_count)::BIGINT AS success_count
FROM {{counted_rule_pairs}} p
GROUP BY rule_id, dim_values, minute_ms
