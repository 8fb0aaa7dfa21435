-- Faults of redistribution rules, in use and drafted.
-- NaN is found by its text: an isnan filter on a Parquet scan can skip such rows.
WITH rules AS (
    SELECT * FROM redistribution_rules UNION ALL BY NAME SELECT * FROM rule_drafts
), phases AS (
    SELECT unnest(['initializer', 'holder', 'closer']) AS phase
), labels AS (
    SELECT rule_set, phase, rule_id, unnest(redistribution_channel_labels) AS label FROM rules
)
SELECT DISTINCT rule_set, p.phase, NULL AS rule_id, 'missing_phase' AS fault, NULL AS label
FROM rules r, phases p
WHERE NOT EXISTS (SELECT 1 FROM rules o WHERE o.rule_set = r.rule_set AND o.phase = p.phase)
UNION
SELECT rule_set, phase, rule_id, 'repeated_phase', NULL FROM rules
QUALIFY count(*) OVER (PARTITION BY rule_set, phase) > 1
UNION
SELECT rule_set, phase, rule_id, 'unknown_phase', NULL FROM rules
WHERE phase NOT IN (SELECT phase FROM phases)
UNION
SELECT rule_set, phase, rule_id, 'unknown_direction', NULL FROM rules
WHERE direction NOT IN ('earlier_sessions_only', 'any_session', 'later_sessions_only')
UNION
SELECT rule_set, phase, rule_id, 'bad_threshold', NULL FROM rules
WHERE receive_threshold < 0 OR CAST(receive_threshold AS VARCHAR) = 'nan'
UNION
SELECT rule_set, phase, rule_id, 'unmatched_label', label FROM labels l
WHERE NOT EXISTS (SELECT 1 FROM session_sources s WHERE s.channel_name = l.label)
