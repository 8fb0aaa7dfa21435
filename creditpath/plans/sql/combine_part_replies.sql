-- Credit of journeys sent in parts: each part's credit scaled by its share of the journey's elements.
WITH r AS (
    SELECT response_id, conversion_id, part_no, parts, received_at, body,
           TRY_CAST(json_extract(body, '$.statusCode') AS INTEGER) AS status_code
    FROM scorer_part_responses
    WHERE body IS NOT NULL AND json_valid(body)
), latest AS (
    SELECT *, row_number() OVER (
        PARTITION BY conversion_id, parts, part_no ORDER BY received_at DESC, response_id DESC) AS newest
    FROM r WHERE status_code IN (200, 206) AND part_no BETWEEN 1 AND parts
), answered AS (
    SELECT conversion_id, parts, part_no, body FROM latest WHERE newest = 1
), chosen AS (
    SELECT conversion_id, max(parts) AS parts FROM (
        SELECT conversion_id, parts FROM answered GROUP BY ALL HAVING count(*) = parts
    ) GROUP BY ALL
), elements AS (
    SELECT DISTINCT conversion_id, parts, part_no,
           unnest(from_json(json_extract(body, '$.value'),
               '[{"conversion_id":"VARCHAR","session_id":"VARCHAR","initializer":"DOUBLE","holder":"DOUBLE","closer":"DOUBLE","ihc":"DOUBLE"}]')) AS e
    FROM answered SEMI JOIN chosen USING (conversion_id, parts)
), shares AS (
    SELECT *, count(*) OVER (PARTITION BY conversion_id, part_no)
              / CAST(count(*) OVER (PARTITION BY conversion_id) AS DOUBLE) AS share
    FROM elements
)
SELECT conversion_id, e.session_id AS session_id, sum(e.initializer * share) AS initializer,
       sum(e.holder * share) AS holder, sum(e.closer * share) AS closer, sum(e.ihc * share) AS ihc, parts
FROM shares GROUP BY conversion_id, e.session_id, parts
