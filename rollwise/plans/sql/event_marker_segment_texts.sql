-- Per user in event_id order, event types between signups, closed by each signup.
WITH v AS (SELECT user_id, event_id, event_type, event_type = 'signup' AS m FROM events WHERE event_type IS NOT NULL),
c AS (
    SELECT *, coalesce(sum(m::INTEGER) OVER (PARTITION BY user_id ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
    FROM v
),
markers AS (SELECT user_id, seg, event_id AS marker_event_id FROM c WHERE m),
segs AS (
    SELECT user_id, seg, string_agg(event_type || ' ', '' ORDER BY event_id) AS text, count(*)::BIGINT AS count
    FROM c WHERE NOT m GROUP BY ALL
)
SELECT m.user_id, marker_event_id, text, count FROM markers m JOIN segs s ON m.user_id IS NOT DISTINCT FROM s.user_id AND m.seg = s.seg
