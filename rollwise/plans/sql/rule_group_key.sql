-- Counted pairs labelled with sha1(rule id || every group-by value in order).
SELECT event_id, rule_id,
       sha1(rule_id::VARCHAR || array_to_string(list_transform(groupby, lambda g: coalesce(content[g], 'undefined')), '')) AS group_key
FROM {{counted_rule_pairs}} p
