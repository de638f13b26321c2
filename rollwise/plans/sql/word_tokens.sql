-- Each line's non-empty lower-cased word tokens with their 0-based position.
SELECT line_id, (row_number() OVER (PARTITION BY line_id ORDER BY i) - 1)::INTEGER AS pos, word
FROM (
    SELECT line_id, unnest(regexp_split_to_array(lower(line), '[^a-z0-9_]+')) AS word,
           generate_subscripts(regexp_split_to_array(lower(line), '[^a-z0-9_]+'), 1) AS i
    FROM socket_lines
)
WHERE word <> ''
