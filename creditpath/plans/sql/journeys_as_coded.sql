-- As-coded journeys: same-user sessions with a cost row whose clock time is at or after the conversion's.
WITH s AS (
    SELECT DISTINCT * FROM session_sources
), k AS (
    SELECT DISTINCT * FROM session_costs
), c AS (
    SELECT DISTINCT * FROM conversions
)
SELECT c.conv_id AS conversion_id, s.session_id,
       TRY_CAST(s.event_date || ' ' || s.event_time AS TIMESTAMP) AS "timestamp",
       s.channel_name AS channel_label, s.holder_engagement, s.closer_engagement,
       CASE WHEN k.cost IS NULL OR isnan(k.cost) THEN 0 ELSE 1 END AS conversion,
       s.impression_interaction
FROM s
JOIN k ON s.session_id = k.session_id
JOIN c ON s.user_id = c.user_id
WHERE regexp_full_match(s.event_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  AND regexp_full_match(c.conv_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  AND s.event_time >= c.conv_time
