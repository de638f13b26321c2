-- Timed lines split into lower-cased word pieces (trailing empties
-- dropped); accepted when piece 2 is a 64-bit decimal integer.
WITH p AS (
    SELECT line_id,
           CASE WHEN regexp_replace(lower(line), '[^a-z0-9_]+$', '') = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(regexp_replace(lower(line), '[^a-z0-9_]+$', ''), '[^a-z0-9_]+') END AS pieces
    FROM timed_lines
)
SELECT line_id, pieces[1] AS uid, TRY_CAST(pieces[2] AS BIGINT) AS ts_ms, pieces[3] AS data
FROM p
WHERE len(pieces) >= 3 AND regexp_full_match(pieces[2], '[0-9]+') AND TRY_CAST(pieces[2] AS BIGINT) IS NOT NULL
