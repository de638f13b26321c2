-- Rows kept (odd value) and dropped (even or null value).
SELECT count(*) FILTER (WHERE value % 2 <> 0)::BIGINT AS kept,
       count(*) FILTER (WHERE value IS NULL OR value % 2 = 0)::BIGINT AS dropped
FROM keyed_values
