-- Per-minute metrics for the events table mapped to logs, with three fixed
-- rules: 1 by event_type over 60/300/3600 s; 2 by event_type and region
-- when rt > 100, over 60 s; 3 ungrouped when the last applicable of
-- (event_type != 'view', k < 50) holds, over 300 s.
WITH logs AS (
    SELECT ts AS date_time, event_type, value,
           TRY_CAST(json_extract_string(props, '$.k') AS DOUBLE) AS k
    FROM events
    WHERE ts IS NOT NULL
),
pairs AS (
    SELECT 1 AS rule_id, [coalesce(event_type, 'undefined')] AS dim_values, [60, 300, 3600] AS periods, * FROM logs
    UNION ALL
    SELECT 2, [coalesce(event_type, 'undefined'), 'undefined'], [60], * FROM logs
    WHERE value IS NULL OR (NOT isnan(value) AND value > 100)
    UNION ALL
    SELECT 3, []::VARCHAR[], [300], * FROM logs
    WHERE CASE WHEN k IS NOT NULL THEN k < 50
               WHEN event_type IS NOT NULL THEN event_type <> 'view'
               ELSE TRUE END
),
buckets AS (
    SELECT rule_id, dim_values, periods,
           (floor(epoch_ms(date_time) / 60000) * 60000)::BIGINT AS minute_ms,
           coalesce(value, 0.0) AS rt,
           CASE WHEN event_type = 'error' THEN 0 ELSE 1 END AS success
    FROM pairs
),
expanded AS (SELECT *, unnest(periods) AS period FROM buckets)
SELECT rule_id::INTEGER AS rule_id, dim_values, period::BIGINT AS period,
       (minute_ms + j * 60000 - period * 1000)::BIGINT AS start_ms,
       sum(rt) AS rt, count(*)::BIGINT AS count, sum(success)::BIGINT AS success_count
FROM expanded CROSS JOIN range(1, 61) t(j)
WHERE j * 60 <= period
GROUP BY ALL
