-- Lower-cased ASCII word tokens of all socket lines and their counts.
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(lower(line), '[^a-z0-9_]+')) AS word FROM socket_lines)
WHERE word <> ''
GROUP BY word
