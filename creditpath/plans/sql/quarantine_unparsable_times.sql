-- Session and conversion rows whose time text is not exactly HH:mm:ss.
SELECT DISTINCT 'session_sources' AS source_table, session_id AS row_key, event_time AS time_text
FROM session_sources
WHERE NOT COALESCE(regexp_full_match(event_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), FALSE)
UNION ALL
SELECT DISTINCT 'conversions', conv_id, conv_time
FROM conversions
WHERE NOT COALESCE(regexp_full_match(conv_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), FALSE)
