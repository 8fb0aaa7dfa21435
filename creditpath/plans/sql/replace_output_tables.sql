-- Rows and distinct keys of the replaced attribution and channel report tables.
SELECT 'attribution_customer_journey' AS table_name, COUNT(*) AS row_count,
       COUNT(DISTINCT (conv_id, session_id)) AS distinct_keys
FROM (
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
) AS attribution
UNION ALL
SELECT 'channel_reporting', COUNT(*), COUNT(DISTINCT (channel_name, date))
FROM (
WITH s AS (
    SELECT DISTINCT * FROM session_sources
), k AS (
    SELECT session_id, CASE WHEN isnan(cost) THEN NULL ELSE CAST(cost AS DOUBLE) END AS cost
    FROM (SELECT DISTINCT * FROM session_costs)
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
), credit AS (
    SELECT st.channel_name, st.event_date,
           (st.impression_interaction * w.initializer_weight + st.holder_engagement * w.holder_weight
            + st.closer_engagement * w.closer_weight) / 3.0 AS ihc,
           CAST(ct.revenue AS DOUBLE) AS revenue
    FROM st
    JOIN ct ON st.user_id = ct.user_id AND st.ts < ct.ts
    LEFT JOIN channel_weights w ON w.channel = st.channel_name
), spend AS (
    SELECT s.channel_name, s.event_date, SUM(k.cost) AS cost
    FROM s LEFT JOIN k ON s.session_id = k.session_id
    GROUP BY s.channel_name, s.event_date
), credited AS (
    SELECT channel_name, event_date, SUM(ihc) AS ihc, SUM(ihc * revenue) AS ihc_revenue
    FROM credit GROUP BY channel_name, event_date
)
SELECT spend.channel_name, TRY_CAST(spend.event_date AS DATE) AS date,
       COALESCE(spend.cost, 0) AS cost, COALESCE(credited.ihc, 0) AS ihc,
       COALESCE(credited.ihc_revenue, 0) AS ihc_revenue
FROM spend LEFT JOIN credited
  ON spend.channel_name = credited.channel_name AND spend.event_date = credited.event_date
) AS report
