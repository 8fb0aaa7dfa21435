-- Corrected channel-day report whose credit is the standard rule set's redistributed credit.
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
), rule AS (
    SELECT phase, direction, receive_threshold AS thr, redistribution_channel_labels AS labels
    FROM redistribution_rules WHERE rule_set = 'standard'
), phased AS (
    SELECT j.conv_id, j.session_id, j.ts, j.channel_name, 'initializer' AS phase, j.initializer AS x FROM j
    UNION ALL
    SELECT j.conv_id, j.session_id, j.ts, j.channel_name, 'holder', j.holder FROM j
    UNION ALL
    SELECT j.conv_id, j.session_id, j.ts, j.channel_name, 'closer', j.closer FROM j
), b AS (
    SELECT p.conv_id, p.session_id, p.phase, p.x, rule.direction,
           row_number() OVER (PARTITION BY p.conv_id, p.phase ORDER BY p.ts, p.session_id) AS pos,
           COALESCE(list_contains(rule.labels, p.channel_name), FALSE) AS donor,
           NOT COALESCE(list_contains(rule.labels, p.channel_name), FALSE)
             AND p.x IS NOT NULL AND p.x > rule.thr AS receiver
    FROM phased p JOIN rule ON rule.phase = p.phase
), reach AS (
    SELECT d.conv_id, d.phase, d.pos AS donor_pos, d.x AS donor_x, r.pos AS receiver_pos, r.x AS receiver_x
    FROM b d JOIN b r
      ON d.conv_id = r.conv_id AND d.phase = r.phase AND r.receiver
     AND ((d.direction = 'earlier_sessions_only' AND r.pos < d.pos)
       OR (d.direction = 'later_sessions_only' AND r.pos > d.pos)
       OR d.direction = 'any_session')
    WHERE d.donor AND d.x IS NOT NULL
), pool AS (
    SELECT conv_id, phase, donor_pos, SUM(receiver_x) AS pool FROM reach GROUP BY conv_id, phase, donor_pos
), gain AS (
    SELECT reach.conv_id, reach.phase, reach.receiver_pos, SUM(reach.donor_x * reach.receiver_x / pool.pool) AS gain
    FROM reach JOIN pool
      ON reach.conv_id = pool.conv_id AND reach.phase = pool.phase AND reach.donor_pos = pool.donor_pos
    WHERE pool.pool > 0
    GROUP BY reach.conv_id, reach.phase, reach.receiver_pos
), moved AS (
    SELECT b.conv_id, b.session_id, b.phase, b.x AS credit,
           CASE WHEN b.x IS NULL THEN NULL
                WHEN b.donor AND COALESCE(pool.pool, 0) > 0 THEN 0.0
                WHEN b.receiver THEN b.x + COALESCE(gain.gain, 0)
                ELSE b.x END AS redistributed
    FROM b
    LEFT JOIN pool ON b.conv_id = pool.conv_id AND b.phase = pool.phase AND b.pos = pool.donor_pos
    LEFT JOIN gain ON b.conv_id = gain.conv_id AND b.phase = gain.phase AND b.pos = gain.receiver_pos
), per_row AS (
    SELECT j.conv_id, j.session_id, j.channel_name, j.event_date, j.revenue,
           COALESCE(mi.redistributed, j.initializer) AS initializer,
           COALESCE(mh.redistributed, j.holder) AS holder,
           COALESCE(mc.redistributed, j.closer) AS closer
    FROM j
    LEFT JOIN moved mi ON mi.conv_id = j.conv_id AND mi.session_id = j.session_id AND mi.phase = 'initializer'
    LEFT JOIN moved mh ON mh.conv_id = j.conv_id AND mh.session_id = j.session_id AND mh.phase = 'holder'
    LEFT JOIN moved mc ON mc.conv_id = j.conv_id AND mc.session_id = j.session_id AND mc.phase = 'closer'
), scored AS (
    SELECT *, (initializer + holder + closer) / 3.0 AS ihc FROM per_row
), k AS (
    SELECT session_id, CASE WHEN isnan(cost) THEN NULL ELSE CAST(cost AS DOUBLE) END AS cost
    FROM (SELECT DISTINCT * FROM session_costs)
), spend AS (
    SELECT s.channel_name, s.event_date, SUM(k.cost) AS cost
    FROM s LEFT JOIN k ON s.session_id = k.session_id
    GROUP BY s.channel_name, s.event_date
), credited AS (
    SELECT channel_name, event_date, SUM(ihc) AS ihc, SUM(ihc * revenue) AS ihc_revenue
    FROM scored GROUP BY channel_name, event_date
)
SELECT spend.channel_name, TRY_CAST(spend.event_date AS DATE) AS date,
       COALESCE(spend.cost, 0) AS cost, COALESCE(credited.ihc, 0) AS ihc,
       COALESCE(credited.ihc_revenue, 0) AS ihc_revenue
FROM spend LEFT JOIN credited
  ON spend.channel_name = credited.channel_name AND spend.event_date = credited.event_date
