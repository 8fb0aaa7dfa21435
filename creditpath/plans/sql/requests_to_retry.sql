-- Conversions with corrected journeys and no usable scorer reply.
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
), cand AS (
    SELECT DISTINCT ct.conv_id FROM ct
    WHERE EXISTS (SELECT 1 FROM st WHERE st.user_id = ct.user_id AND st.ts < ct.ts)
), resp AS (
    SELECT conversion_id, COUNT(*) AS attempts, MAX(received_at) AS last_received_at,
           MAX(CASE WHEN body IS NOT NULL AND json_valid(body)
                     AND TRY_CAST(json_extract(body, '$.statusCode') AS INTEGER) IN (200, 206)
                    THEN 1 ELSE 0 END) AS usable
    FROM scorer_responses GROUP BY conversion_id
)
SELECT cand.conv_id AS conversion_id,
       CASE WHEN resp.conversion_id IS NULL THEN 'never_sent' ELSE 'no_usable_reply' END AS reason,
       COALESCE(resp.attempts, 0) AS attempts, resp.last_received_at
FROM cand LEFT JOIN resp ON cand.conv_id = resp.conversion_id
WHERE resp.conversion_id IS NULL OR resp.usable = 0
