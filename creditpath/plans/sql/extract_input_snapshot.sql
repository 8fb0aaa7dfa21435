-- Rows, distinct keys and null costs of the three input tables, read whole.
SELECT 'conversions' AS table_name, COUNT(*) AS row_count, COUNT(DISTINCT conv_id) AS distinct_keys, 0 AS null_costs
FROM conversions
UNION ALL
SELECT 'session_sources', COUNT(*), COUNT(DISTINCT session_id), 0 FROM session_sources
UNION ALL
SELECT 'session_costs', COUNT(*), COUNT(DISTINCT session_id), count_if(cost IS NULL) FROM session_costs
