-- Counted (log, rule) pairs in "last applicable filter decides" mode, with
-- their minute, group values and measures.
SELECT event_id, rule_id, date_time,
       (floor(epoch_ms(date_time) / 60000) * 60000)::BIGINT AS minute_ms,
       list_transform(list_filter(groupby, lambda g, i: list_position(groupby, g) = i),
                      lambda g: coalesce(content[g], 'undefined')) AS dim_values,
       CASE WHEN rt_text IS NULL THEN 0.0
            ELSE TRY_CAST(regexp_replace(trim(rt_text, ' \t\n\r'), '[fFdD]$', '') AS DOUBLE) END AS rt,
       1::BIGINT AS count,
       CASE WHEN TRY_CAST(status_text AS INTEGER) < 400 THEN 1 ELSE 0 END::BIGINT AS success_count,
       periods, groupby, content
FROM {{judged_rule_pairs}} j
WHERE verdict_last AND NOT bad_compare AND rt_ok AND status_ok
