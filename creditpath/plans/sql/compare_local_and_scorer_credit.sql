-- Local corrected credit next to the scorer's for conversions with a usable reply.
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
), j AS (
    SELECT ct.conv_id, ct.user_id, ct.ts AS conv_ts, ct.conv_date, CAST(ct.revenue AS DOUBLE) AS revenue,
           st.session_id, st.ts, st.channel_name, st.event_date,
           st.holder_engagement, st.closer_engagement, st.impression_interaction,
           st.impression_interaction * w.initializer_weight AS initializer,
           st.holder_engagement * w.holder_weight AS holder,
           st.closer_engagement * w.closer_weight AS closer,
           (st.impression_interaction * w.initializer_weight + st.holder_engagement * w.holder_weight
            + st.closer_engagement * w.closer_weight) / 3.0 AS ihc
    FROM st
    JOIN ct ON st.user_id = ct.user_id AND st.ts < ct.ts
    LEFT JOIN channel_weights w ON w.channel = st.channel_name
), parsed_credit AS (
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
), local_credit AS (
    SELECT conv_id, session_id, ihc FROM j WHERE conv_id IN (SELECT conversion_id FROM parsed_credit)
)
SELECT COALESCE(l.conv_id, p.conversion_id) AS conv_id, COALESCE(l.session_id, p.session_id) AS session_id,
       l.ihc AS local_ihc, p.ihc AS scorer_ihc,
       CASE WHEN l.conv_id IS NOT NULL AND p.conversion_id IS NOT NULL THEN 'both'
            WHEN l.conv_id IS NOT NULL THEN 'local_only' ELSE 'scorer_only' END AS status,
       p.ihc - l.ihc AS difference
FROM local_credit l
FULL OUTER JOIN parsed_credit p ON l.conv_id = p.conversion_id AND l.session_id = p.session_id
