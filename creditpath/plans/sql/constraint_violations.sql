-- Null required columns and repeated keys of each input table.
SELECT 'session_sources' AS table_name, 'null:' || col AS "check", violations
FROM (
    UNPIVOT (
        SELECT count_if(session_id IS NULL) AS session_id, count_if(user_id IS NULL) AS user_id,
               count_if(event_date IS NULL) AS event_date, count_if(event_time IS NULL) AS event_time,
               count_if(channel_name IS NULL) AS channel_name,
               count_if(holder_engagement IS NULL) AS holder_engagement,
               count_if(closer_engagement IS NULL) AS closer_engagement,
               count_if(impression_interaction IS NULL) AS impression_interaction
        FROM session_sources
    ) ON COLUMNS(*) INTO NAME col VALUE violations
)
UNION ALL
SELECT 'session_sources', 'key', COUNT(*) - COUNT(DISTINCT session_id) FROM session_sources
UNION ALL
SELECT 'conversions' AS table_name, 'null:' || col, violations
FROM (
    UNPIVOT (
        SELECT count_if(conv_id IS NULL) AS conv_id, count_if(user_id IS NULL) AS user_id,
               count_if(conv_date IS NULL) AS conv_date, count_if(conv_time IS NULL) AS conv_time,
               count_if(revenue IS NULL) AS revenue
        FROM conversions
    ) ON COLUMNS(*) INTO NAME col VALUE violations
)
UNION ALL
SELECT 'conversions', 'key', COUNT(*) - COUNT(DISTINCT conv_id) FROM conversions
UNION ALL
SELECT 'session_costs', 'null:session_id', count_if(session_id IS NULL) FROM session_costs
UNION ALL
SELECT 'session_costs', 'key', COUNT(*) - COUNT(DISTINCT session_id) FROM session_costs
