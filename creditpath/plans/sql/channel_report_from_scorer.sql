-- Channel-day report whose credit comes from the parsed scorer replies.
WITH r AS (
    SELECT response_id, conversion_id, received_at, body,
           TRY_CAST(json_extract(body, '$.statusCode') AS INTEGER) AS status_code
    FROM scorer_responses
    WHERE body IS NOT NULL AND json_valid(body)
), usable AS (
    SELECT *, row_number() OVER (PARTITION BY conversion_id ORDER BY received_at DESC, response_id DESC) AS newest
    FROM r WHERE status_code IN (200, 206)
), elements AS (
    SELECT response_id, received_at, status_code,
           unnest(from_json(json_extract(body, '$.value'),
               '[{"conversion_id":"VARCHAR","session_id":"VARCHAR","initializer":"DOUBLE","holder":"DOUBLE","closer":"DOUBLE","ihc":"DOUBLE"}]')) AS e
    FROM usable WHERE newest = 1
), parsed AS (
    SELECT DISTINCT e.conversion_id, e.session_id, e.initializer, e.holder, e.closer, e.ihc,
           status_code, response_id, received_at
    FROM elements
), s AS (
    SELECT DISTINCT * FROM session_sources
), c AS (
    SELECT DISTINCT * FROM conversions
), k AS (
    SELECT session_id, CASE WHEN isnan(cost) THEN NULL ELSE CAST(cost AS DOUBLE) END AS cost
    FROM (SELECT DISTINCT * FROM session_costs)
), spend AS (
    SELECT s.channel_name, s.event_date, SUM(k.cost) AS cost
    FROM s LEFT JOIN k ON s.session_id = k.session_id
    GROUP BY s.channel_name, s.event_date
), credited AS (
    SELECT s.channel_name, s.event_date, SUM(parsed.ihc) AS ihc,
           SUM(parsed.ihc * CAST(c.revenue AS DOUBLE)) AS ihc_revenue
    FROM parsed
    JOIN s ON s.session_id = parsed.session_id
    JOIN c ON c.conv_id = parsed.conversion_id
    GROUP BY s.channel_name, s.event_date
)
SELECT spend.channel_name, TRY_CAST(spend.event_date AS DATE) AS date,
       COALESCE(spend.cost, 0) AS cost, COALESCE(credited.ihc, 0) AS ihc,
       COALESCE(credited.ihc_revenue, 0) AS ihc_revenue
FROM spend LEFT JOIN credited
  ON spend.channel_name = credited.channel_name AND spend.event_date = credited.event_date
