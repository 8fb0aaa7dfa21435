-- Running spend and distinct sessions per channel and session date.
WITH s AS (
    SELECT DISTINCT * FROM session_sources
), k AS (
    SELECT session_id, CASE WHEN isnan(cost) THEN NULL ELSE CAST(cost AS DOUBLE) END AS cost
    FROM (SELECT DISTINCT * FROM session_costs)
), spend AS (
    SELECT s.channel_name, s.event_date, SUM(k.cost) AS cost
    FROM s LEFT JOIN k ON s.session_id = k.session_id
    GROUP BY s.channel_name, s.event_date
), counted AS (
    SELECT channel_name, event_date, COUNT(*) AS sessions FROM s GROUP BY channel_name, event_date
)
SELECT spend.channel_name, TRY_CAST(spend.event_date AS DATE) AS date, counted.sessions,
       COALESCE(spend.cost, 0) AS cost
FROM spend JOIN counted ON spend.channel_name = counted.channel_name AND spend.event_date = counted.event_date
