-- Every failure reported in a whole-JSON scorer reply.
WITH r AS (
    SELECT response_id, conversion_id, body,
           TRY_CAST(json_extract(body, '$.statusCode') AS INTEGER) AS status_code
    FROM scorer_responses
    WHERE body IS NOT NULL AND json_valid(body)
), errors AS (
    SELECT response_id, conversion_id, status_code,
           unnest(from_json(json_extract(body, '$.partialFailureErrors'),
               '[{"session_id":"VARCHAR","conversion_id":"VARCHAR","message":"VARCHAR"}]')) AS e
    FROM r
)
SELECT response_id, conversion_id, status_code, e.session_id, e.message FROM errors
