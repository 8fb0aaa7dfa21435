-- Rows appended (one per distinct key) and rejected when appending each input table to an empty keyed table.
SELECT 'session_sources' AS table_name, COUNT(DISTINCT session_id) AS appended,
       COUNT(*) - COUNT(DISTINCT session_id) AS rejected
FROM session_sources
UNION ALL
SELECT 'conversions', COUNT(DISTINCT conv_id), COUNT(*) - COUNT(DISTINCT conv_id) FROM conversions
UNION ALL
SELECT 'session_costs', COUNT(DISTINCT session_id), COUNT(*) - COUNT(DISTINCT session_id) FROM session_costs
