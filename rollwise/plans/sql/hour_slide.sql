-- Minute buckets summed in 60-minute windows that start on every minute.
WITH buckets AS (
    SELECT rule_id, dim_values, minute_ms, sum(rt) AS rt, sum(count) AS count, sum(success_count) AS success_count
    FROM {{counted_rule_pairs}} p
    GROUP BY ALL
)
SELECT rule_id, dim_values,
       make_timestamp((minute_ms - k * 60000) * 1000) AS window_start,
       make_timestamp((minute_ms - k * 60000 + 3600000) * 1000) AS window_end,
       sum(rt) AS rt, sum(count)::BIGINT AS count, sum(success_count)::BIGINT AS success_count
FROM buckets CROSS JOIN range(0, 60) t(k)
GROUP BY ALL
