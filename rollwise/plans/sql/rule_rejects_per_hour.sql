-- Set-aside (log, rule) pairs per event hour, rule and reason: a compared
-- value or operand that is not a number, then (for matched pairs) rt, then status.
SELECT date_trunc('hour', date_time) AS hour, rule_id,
       CASE WHEN bad_compare THEN 'non_numeric_filter_value'
            WHEN NOT rt_ok THEN 'non_numeric_rt'
            ELSE 'bad_status' END AS reason,
       count(*)::BIGINT AS pairs
FROM {{judged_rule_pairs}} j
WHERE bad_compare OR (verdict_last AND (NOT rt_ok OR NOT status_ok))
GROUP BY ALL
