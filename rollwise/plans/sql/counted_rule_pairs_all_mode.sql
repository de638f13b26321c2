-- Counted pairs where every applicable filter must hold.
SELECT event_id, rule_id,
       CASE WHEN rt_text IS NULL THEN 0.0
            ELSE TRY_CAST(regexp_replace(trim(rt_text, ' \t\n\r'), '[fFdD]$', '') AS DOUBLE) END AS rt,
       CASE WHEN TRY_CAST(status_text AS INTEGER) < 400 THEN 1 ELSE 0 END::BIGINT AS success_count
FROM {{judged_rule_pairs}} j
WHERE verdict_all AND NOT bad_compare AND rt_ok AND status_ok
