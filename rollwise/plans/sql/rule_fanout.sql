-- One row per counted (log, rule) pair with its measures.
SELECT event_id, rule_id, date_time, minute_ms, dim_values, rt, count, success_count
FROM {{counted_rule_pairs}} p
