-- Per conversion date: conversions with corrected journeys and why the others have none.
WITH s AS (
    SELECT DISTINCT * FROM session_sources
), c AS (
    SELECT DISTINCT * FROM conversions
), st AS (
    SELECT user_id, CAST(event_date || ' ' || event_time AS TIMESTAMP) AS ts FROM s
    WHERE regexp_full_match(event_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND TRY_CAST(event_date AS DATE) IS NOT NULL
), flags AS (
    SELECT c.conv_id, c.conv_date,
           COALESCE(regexp_full_match(c.conv_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), FALSE) AS valid,
           EXISTS (SELECT 1 FROM s WHERE s.user_id = c.user_id) AS has_sessions,
           EXISTS (
               SELECT 1 FROM st
               WHERE st.user_id = c.user_id
                 AND st.ts < TRY_CAST(c.conv_date || ' ' || c.conv_time AS TIMESTAMP)
           ) AS earlier
    FROM c
)
SELECT CAST(conv_date AS DATE) AS date, COUNT(*) AS conversions,
       count_if(valid AND earlier) AS with_journey,
       count_if(NOT valid) AS bad_time,
       count_if(valid AND NOT has_sessions) AS no_sessions,
       count_if(valid AND has_sessions AND NOT earlier) AS no_earlier_session
FROM flags GROUP BY conv_date
