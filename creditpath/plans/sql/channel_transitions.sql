-- Steps between consecutive sessions of corrected journeys, from the start to the conversion.
WITH s AS (
    SELECT DISTINCT * FROM session_sources
), c AS (
    SELECT DISTINCT * FROM conversions
), st AS (
    SELECT *, CAST(event_date || ' ' || event_time AS TIMESTAMP) AS ts FROM s
    WHERE regexp_full_match(event_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(event_date AS DATE) IS NOT NULL
), ct AS (
    SELECT *, CAST(conv_date || ' ' || conv_time AS TIMESTAMP) AS ts FROM c
    WHERE regexp_full_match(conv_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND regexp_full_match(conv_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(conv_date AS DATE) IS NOT NULL
), j AS (
    SELECT ct.conv_id, ct.revenue, st.channel_name, lag(st.channel_name) OVER journey AS previous,
           lead(st.session_id) OVER journey IS NULL AS is_last
    FROM st JOIN ct ON st.user_id = ct.user_id AND st.ts < ct.ts
    WINDOW journey AS (PARTITION BY ct.conv_id ORDER BY st.ts, st.session_id)
), steps AS (
    SELECT conv_id, revenue, previous AS from_channel, channel_name AS to_channel FROM j
    UNION ALL
    SELECT conv_id, revenue, channel_name, NULL FROM j WHERE is_last
), per_conversion AS (
    SELECT conv_id, from_channel, to_channel, count(*) AS steps, any_value(revenue) AS revenue
    FROM steps GROUP BY ALL
)
SELECT from_channel, to_channel, CAST(sum(steps) AS BIGINT) AS steps, count(*) AS conversions,
       CAST(sum(revenue) AS DOUBLE) AS revenue
FROM per_conversion GROUP BY ALL
