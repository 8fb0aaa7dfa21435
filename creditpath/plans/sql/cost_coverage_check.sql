-- Sessions without cost rows, null/NaN and negative costs per date, and cost rows naming no session.
WITH s AS (
    SELECT DISTINCT * FROM session_sources
), k AS (
    SELECT DISTINCT * FROM session_costs
), per_date AS (
    SELECT CAST(s.event_date AS DATE) AS date, COUNT(*) AS sessions,
           count_if(k.session_id IS NULL) AS without_cost_row,
           count_if(k.session_id IS NOT NULL AND (k.cost IS NULL OR isnan(k.cost))) AS null_cost,
           SUM(CASE WHEN k.cost < 0 THEN 1 ELSE 0 END) AS negative_cost,
           0 AS orphan_cost_rows
    FROM s LEFT JOIN k ON s.session_id = k.session_id
    GROUP BY s.event_date
), orphans AS (
    SELECT NULL::DATE AS date, 0 AS sessions, 0 AS without_cost_row, 0 AS null_cost, 0 AS negative_cost,
           COUNT(*) AS orphan_cost_rows
    FROM k WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.session_id = k.session_id)
)
SELECT * FROM per_date
UNION ALL
SELECT * FROM orphans WHERE orphan_cost_rows > 0
