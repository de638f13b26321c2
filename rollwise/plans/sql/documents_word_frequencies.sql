-- Lower-cased ASCII word tokens of all document texts and their counts.
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(lower(text), '[^a-z0-9_]+')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> ''
GROUP BY word
