-- Session channel labels without a weights row, with counts, dates and cost.
WITH s AS (
    SELECT DISTINCT * FROM session_sources
), k AS (
    SELECT session_id, CASE WHEN isnan(cost) THEN NULL ELSE CAST(cost AS DOUBLE) END AS cost
    FROM (SELECT DISTINCT * FROM session_costs)
)
SELECT s.channel_name, COUNT(*) AS sessions, MIN(CAST(s.event_date AS DATE)) AS first_date,
       MAX(CAST(s.event_date AS DATE)) AS last_date, COALESCE(SUM(k.cost), 0) AS cost
FROM s LEFT JOIN k ON s.session_id = k.session_id
WHERE s.channel_name NOT IN (SELECT channel FROM channel_weights)
GROUP BY s.channel_name
