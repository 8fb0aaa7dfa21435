-- Credit rows of each conversion's latest usable scorer reply.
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
)
SELECT * FROM parsed
