-- ihc of corrected journey rows: mean of the three phase credits.
WITH s AS (
    SELECT DISTINCT * FROM session_sources
), c AS (
    SELECT DISTINCT * FROM conversions
), st AS (
    SELECT *, CAST(event_date || ' ' || event_time AS TIMESTAMP) AS ts FROM s
    WHERE regexp_full_match(event_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND TRY_CAST(event_date AS DATE) IS NOT NULL
), ct AS (
    SELECT *, CAST(conv_date || ' ' || conv_time AS TIMESTAMP) AS ts FROM c
    WHERE regexp_full_match(conv_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND TRY_CAST(conv_date AS DATE) IS NOT NULL
)
SELECT ct.conv_id, st.session_id,
       (st.impression_interaction * w.initializer_weight + st.holder_engagement * w.holder_weight
        + st.closer_engagement * w.closer_weight) / 3.0 AS ihc
FROM st
JOIN ct ON st.user_id = ct.user_id AND st.ts < ct.ts
LEFT JOIN channel_weights w ON w.channel = st.channel_name
