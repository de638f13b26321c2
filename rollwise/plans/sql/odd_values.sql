-- Rows whose value is odd (negatives included).
SELECT seq, value FROM keyed_values WHERE value % 2 <> 0
