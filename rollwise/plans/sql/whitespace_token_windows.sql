-- White-space tokens counted per word in 5-second arrival windows.
WITH split AS (
    SELECT arrival_ts,
           CASE WHEN line = '' THEN ['']
                WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
           END AS tokens
    FROM socket_lines
),
tokens AS (SELECT arrival_ts, unnest(tokens) AS word FROM split),
w AS (SELECT (floor(epoch_us(arrival_ts) / 5000000) * 5000000)::BIGINT AS s, word FROM tokens)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end, word, count(*)::BIGINT AS count
FROM w GROUP BY ALL
