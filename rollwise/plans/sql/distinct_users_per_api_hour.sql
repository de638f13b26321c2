-- Exact distinct user ids per API path and event hour.
SELECT content['api'] AS api, date_trunc('hour', date_time) AS hour, count(DISTINCT content['uid'])::BIGINT AS users
FROM log_events
WHERE date_time IS NOT NULL AND content['api'] IS NOT NULL AND content['uid'] IS NOT NULL
GROUP BY ALL
