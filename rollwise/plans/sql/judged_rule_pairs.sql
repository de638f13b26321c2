-- Every (log, rule) pair of typed logs with an event time against the
-- static rules, with the verdict of each applicable filter, the verdicts of
-- both matching modes and the reasons a pair would be set aside.
WITH rules AS (
    SELECT rule_id, groupby, filters,
           list_filter(coalesce(periods, [60]::BIGINT[]),
                       lambda p, i: list_position(coalesce(periods, [60]::BIGINT[]), p) = i) AS periods
    FROM metric_rules
),
pairs AS (
    SELECT l.event_id, l.date_time, l.content, r.rule_id, r.groupby, r.filters, r.periods,
           list_filter(r.filters, lambda f: l.content[f.name] IS NOT NULL) AS applicable
    FROM log_events l CROSS JOIN rules r
    WHERE l.date_time IS NOT NULL
),
verdicts AS (
    SELECT *,
           list_transform(applicable, lambda f:
               CASE
                   WHEN f.operation IN ('>', '<', '>=', '<=') THEN coalesce(
                       CASE f.operation
                           WHEN '>' THEN TRY_CAST(regexp_replace(trim(content[f.name], ' \t\n\r'), '[fFdD]$', '') AS DOUBLE) > TRY_CAST(regexp_replace(trim(f.value, ' \t\n\r'), '[fFdD]$', '') AS DOUBLE)
                           WHEN '<' THEN TRY_CAST(regexp_replace(trim(content[f.name], ' \t\n\r'), '[fFdD]$', '') AS DOUBLE) < TRY_CAST(regexp_replace(trim(f.value, ' \t\n\r'), '[fFdD]$', '') AS DOUBLE)
                           WHEN '>=' THEN TRY_CAST(regexp_replace(trim(content[f.name], ' \t\n\r'), '[fFdD]$', '') AS DOUBLE) >= TRY_CAST(regexp_replace(trim(f.value, ' \t\n\r'), '[fFdD]$', '') AS DOUBLE)
                           ELSE TRY_CAST(regexp_replace(trim(content[f.name], ' \t\n\r'), '[fFdD]$', '') AS DOUBLE) <= TRY_CAST(regexp_replace(trim(f.value, ' \t\n\r'), '[fFdD]$', '') AS DOUBLE)
                       END
                       AND NOT isnan(TRY_CAST(regexp_replace(trim(content[f.name], ' \t\n\r'), '[fFdD]$', '') AS DOUBLE))
                       AND NOT isnan(TRY_CAST(regexp_replace(trim(f.value, ' \t\n\r'), '[fFdD]$', '') AS DOUBLE)), FALSE)
                   WHEN f.operation = '=' THEN content[f.name] IS NOT DISTINCT FROM f.value
                   WHEN f.operation = '!=' THEN content[f.name] IS DISTINCT FROM f.value
                   ELSE FALSE
               END) AS holds,
           len(list_filter(applicable, lambda f: f.operation IN ('>', '<', '>=', '<=')
               AND NOT (coalesce(regexp_full_match(content[f.name], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'), false)
                        AND coalesce(regexp_full_match(f.value, '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'), false)))) > 0 AS bad_compare,
           content['rt'] AS rt_text,
           content['status'] AS status_text
    FROM pairs
)
SELECT *,
       CASE WHEN len(holds) = 0 THEN TRUE ELSE holds[-1] END AS verdict_last,
       CASE WHEN len(holds) = 0 THEN TRUE ELSE list_bool_and(holds) END AS verdict_all,
       (rt_text IS NULL OR regexp_full_match(rt_text, '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*')) AS rt_ok,
       (coalesce(regexp_full_match(status_text, '[+-]?[0-9]+'), false) AND TRY_CAST(status_text AS INTEGER) IS NOT NULL) AS status_ok
FROM verdicts
