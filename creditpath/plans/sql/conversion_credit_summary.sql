-- Per conversion with a corrected journey: length, first and last channel, days to convert, credit.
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
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY ts, session_id) AS first_rank,
              row_number() OVER (PARTITION BY conv_id ORDER BY ts DESC, session_id DESC) AS last_rank
    FROM j
), per AS (
    SELECT conv_id, ANY_VALUE(user_id) AS user_id, COUNT(*) AS sessions,
           MAX(CASE WHEN first_rank = 1 THEN channel_name END) AS first_channel,
           MAX(CASE WHEN last_rank = 1 THEN channel_name END) AS last_channel,
           MAX(CASE WHEN first_rank = 1 THEN ts END) AS first_ts,
           ANY_VALUE(conv_ts) AS conv_ts, COALESCE(SUM(ihc), 0) AS ihc, ANY_VALUE(revenue) AS revenue
    FROM ranked GROUP BY conv_id
)
SELECT conv_id, user_id, sessions, first_channel, last_channel,
       CAST(floor(epoch(conv_ts - first_ts) / 86400) AS INTEGER) AS days_to_convert,
       ihc, revenue, ihc * revenue AS ihc_revenue
FROM per
