-- ihc of as-coded journey rows, weights found by exact label text.
WITH s AS (
    SELECT DISTINCT * FROM session_sources
), k AS (
    SELECT DISTINCT * FROM session_costs
), c AS (
    SELECT DISTINCT * FROM conversions
)
SELECT c.conv_id, s.session_id,
       (s.impression_interaction * w.initializer_weight + s.holder_engagement * w.holder_weight
        + s.closer_engagement * w.closer_weight) / 3.0 AS ihc
FROM s
JOIN k ON s.session_id = k.session_id
JOIN c ON s.user_id = c.user_id
LEFT JOIN channel_weights w ON w.channel = s.channel_name
WHERE regexp_full_match(s.event_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  AND regexp_full_match(c.conv_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  AND s.event_time >= c.conv_time
