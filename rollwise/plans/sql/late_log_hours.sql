-- Per event hour: matched logs and those whose minute had closed on arrival.
SELECT date_trunc('hour', date_time) AS hour, count(*)::BIGINT AS matched, count(*) FILTER (WHERE is_late)::BIGINT AS late
FROM {{matched_log_watermarks}} w
GROUP BY ALL
