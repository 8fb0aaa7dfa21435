-- Distinct quarantined rows per input table and first fault.
WITH session_sources_rows AS (
    SELECT DISTINCT * FROM session_sources
), session_sources_copies AS (
    SELECT session_id, COUNT(*) AS n FROM session_sources_rows GROUP BY session_id
), session_sources_marked AS (
    SELECT CASE WHEN r.session_id IS NULL OR r.user_id IS NULL OR r.event_date IS NULL OR r.event_time IS NULL OR r.channel_name IS NULL OR r.holder_engagement IS NULL OR r.closer_engagement IS NULL OR r.impression_interaction IS NULL THEN 'null_required'
                WHEN NOT COALESCE((regexp_full_match(r.event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(r.event_date AS DATE) IS NOT NULL), FALSE) THEN 'bad_date'
                WHEN NOT COALESCE(regexp_full_match(r.event_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), FALSE) THEN 'bad_time'
                WHEN copies.n > 1 THEN 'conflicting_key'
           END AS reason
    FROM session_sources_rows r LEFT JOIN session_sources_copies copies ON r.session_id = copies.session_id
), conversions_rows AS (
    SELECT DISTINCT * FROM conversions
), conversions_copies AS (
    SELECT conv_id, COUNT(*) AS n FROM conversions_rows GROUP BY conv_id
), conversions_marked AS (
    SELECT CASE WHEN r.conv_id IS NULL OR r.user_id IS NULL OR r.conv_date IS NULL OR r.conv_time IS NULL OR r.revenue IS NULL THEN 'null_required'
                WHEN NOT COALESCE((regexp_full_match(r.conv_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(r.conv_date AS DATE) IS NOT NULL), FALSE) THEN 'bad_date'
                WHEN NOT COALESCE(regexp_full_match(r.conv_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), FALSE) THEN 'bad_time'
                WHEN copies.n > 1 THEN 'conflicting_key'
           END AS reason
    FROM conversions_rows r LEFT JOIN conversions_copies copies ON r.conv_id = copies.conv_id
), session_costs_rows AS (
    SELECT DISTINCT * FROM session_costs
), session_costs_copies AS (
    SELECT session_id, COUNT(*) AS n FROM session_costs_rows GROUP BY session_id
), session_costs_marked AS (
    SELECT CASE WHEN r.session_id IS NULL THEN 'null_required'
                WHEN copies.n > 1 THEN 'conflicting_key'
           END AS reason
    FROM session_costs_rows r LEFT JOIN session_costs_copies copies ON r.session_id = copies.session_id
)
SELECT 'session_sources' AS table_name, reason, COUNT(*) AS rows FROM session_sources_marked WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'conversions', reason, COUNT(*) FROM conversions_marked WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'session_costs', reason, COUNT(*) FROM session_costs_marked WHERE reason IS NOT NULL GROUP BY reason
