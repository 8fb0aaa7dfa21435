-- Per channel: lift of its flagged sessions in each phase's journey role, smoothed by a prior of 10.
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
), p AS (
    SELECT j.*, row_number() OVER (PARTITION BY conv_id ORDER BY ts, session_id) AS position,
           count(*) OVER (PARTITION BY conv_id) AS journey_length
    FROM j
), per AS (
    SELECT channel_name,
           COUNT(*) AS journey_rows,
           count_if(impression_interaction > 0) AS fi, count_if(impression_interaction > 0 AND position = 1) AS ri,
           count_if(holder_engagement > 0) AS fh,
           count_if(holder_engagement > 0 AND position > 1 AND position < journey_length) AS rh,
           count_if(closer_engagement > 0) AS fc, count_if(closer_engagement > 0 AND position = journey_length) AS rc
    FROM p GROUP BY channel_name
), tot AS (
    SELECT SUM(fi) AS tfi, SUM(ri) AS tri, SUM(fh) AS tfh, SUM(rh) AS trh, SUM(fc) AS tfc, SUM(rc) AS trc FROM per
)
SELECT channel_name AS channel, journey_rows,
       (ri + 10.0) / (CASE WHEN tfi > 0 THEN fi * tri / tfi ELSE 0 END + 10.0) AS initializer_weight,
       (rh + 10.0) / (CASE WHEN tfh > 0 THEN fh * trh / tfh ELSE 0 END + 10.0) AS holder_weight,
       (rc + 10.0) / (CASE WHEN tfc > 0 THEN fc * trc / tfc ELSE 0 END + 10.0) AS closer_weight
FROM per, tot
