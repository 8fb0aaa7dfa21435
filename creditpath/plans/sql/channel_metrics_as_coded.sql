-- As-coded channel-day report with cost per order and return on ad spend.
WITH s AS (
    SELECT DISTINCT * FROM session_sources
), k AS (
    SELECT session_id, CASE WHEN isnan(cost) THEN NULL ELSE CAST(cost AS DOUBLE) END AS cost
    FROM (SELECT DISTINCT * FROM session_costs)
), c AS (
    SELECT DISTINCT * FROM conversions
), att AS (
    SELECT s.session_id,
           (s.impression_interaction * w.initializer_weight + s.holder_engagement * w.holder_weight
            + s.closer_engagement * w.closer_weight) / 3.0 AS ihc
    FROM s
    JOIN k ON s.session_id = k.session_id
    JOIN c ON s.user_id = c.user_id
    LEFT JOIN channel_weights w ON w.channel = s.channel_name
    WHERE regexp_full_match(s.event_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND regexp_full_match(c.conv_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND s.event_time >= c.conv_time
), wide AS (
    SELECT s.channel_name, s.event_date, k.cost, att.ihc, CAST(c.revenue AS DOUBLE) AS revenue
    FROM s
    LEFT JOIN k ON s.session_id = k.session_id
    LEFT JOIN att ON s.session_id = att.session_id
    LEFT JOIN c ON s.user_id = c.user_id
), report AS (
    SELECT channel_name, TRY_CAST(event_date AS DATE) AS date,
           COALESCE(SUM(cost), 0) AS cost, COALESCE(SUM(ihc), 0) AS ihc,
           COALESCE(SUM(ihc * revenue), 0) AS ihc_revenue
    FROM wide GROUP BY channel_name, event_date
)
SELECT channel_name, date, cost, ihc, ihc_revenue,
       CASE WHEN ihc <> 0 THEN cost / ihc WHEN cost > 0 THEN 'inf'::DOUBLE WHEN cost < 0 THEN '-inf'::DOUBLE END AS CPO,
       CASE WHEN cost <> 0 THEN ihc_revenue / cost WHEN ihc_revenue > 0 THEN 'inf'::DOUBLE WHEN ihc_revenue < 0 THEN '-inf'::DOUBLE END AS ROAS
FROM report
