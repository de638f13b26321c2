-- Each line split at single white-space characters after removing trailing
-- white space; "" is one empty token, an all-white-space line has none.
WITH split AS (
    SELECT line_id,
           CASE WHEN line = '' THEN ['']
                WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
           END AS tokens
    FROM socket_lines
)
SELECT line_id, (i - 1)::INTEGER AS pos, tokens[i] AS token
FROM split, range(1, len(tokens) + 1) t(i)
