-- Corrected journeys: every same-user session strictly before the conversion; last one flagged.
WITH s AS (
    SELECT DISTINCT * FROM session_sources
), c AS (
    SELECT DISTINCT * FROM conversions
), st AS (
    SELECT *, CAST(event_date || ' ' || event_time AS TIMESTAMP) AS ts FROM s
    WHERE regexp_full_match(event_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(event_date AS DATE) IS NOT NULL
), ct AS (
    SELECT *, CAST(conv_date || ' ' || conv_time AS TIMESTAMP) AS ts FROM c
    WHERE regexp_full_match(conv_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND regexp_full_match(conv_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(conv_date AS DATE) IS NOT NULL
), pairs AS (
    SELECT ct.conv_id AS conversion_id, st.session_id, st.ts AS "timestamp",
           st.channel_name AS channel_label, st.holder_engagement, st.closer_engagement,
           st.impression_interaction,
           row_number() OVER (PARTITION BY ct.conv_id ORDER BY st.ts DESC, st.session_id DESC) AS from_last
    FROM st JOIN ct ON st.user_id = ct.user_id AND st.ts < ct.ts
)
SELECT conversion_id, session_id, "timestamp", channel_label, holder_engagement, closer_engagement,
       CASE WHEN from_last = 1 THEN 1 ELSE 0 END AS conversion, impression_interaction
FROM pairs
