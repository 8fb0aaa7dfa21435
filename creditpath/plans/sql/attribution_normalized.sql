-- Corrected credit divided by its conversion's total credit.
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
), j AS (
    SELECT ct.conv_id, ct.user_id, ct.ts AS conv_ts, ct.conv_date, CAST(ct.revenue AS DOUBLE) AS revenue,
           st.session_id, st.ts, st.channel_name, st.event_date,
           st.holder_engagement, st.closer_engagement, st.impression_interaction,
           st.impression_interaction * w.initializer_weight AS initializer,
           st.holder_engagement * w.holder_weight AS holder,
           st.closer_engagement * w.closer_weight AS closer,
           (st.impression_interaction * w.initializer_weight + st.holder_engagement * w.holder_weight
            + st.closer_engagement * w.closer_weight) / 3.0 AS ihc
    FROM st
    JOIN ct ON st.user_id = ct.user_id AND st.ts < ct.ts
    LEFT JOIN channel_weights w ON w.channel = st.channel_name
), t AS (
    SELECT conv_id, SUM(ihc) AS total, COUNT(ihc) AS counted FROM j GROUP BY conv_id
)
SELECT j.conv_id, j.session_id, j.ihc,
       CASE WHEN j.ihc IS NULL OR t.counted = 0 OR t.total = 0 THEN NULL ELSE j.ihc / t.total END AS ihc_normalized
FROM j JOIN t ON j.conv_id = t.conv_id
