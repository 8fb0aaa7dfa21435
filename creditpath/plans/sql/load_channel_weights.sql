-- The channel weights as exact decimals of their two-decimal text.
SELECT channel,
       CAST(CAST(round(initializer_weight, 2) AS VARCHAR) AS DECIMAL(9, 4)) AS initializer_weight,
       CAST(CAST(round(holder_weight, 2) AS VARCHAR) AS DECIMAL(9, 4)) AS holder_weight,
       CAST(CAST(round(closer_weight, 2) AS VARCHAR) AS DECIMAL(9, 4)) AS closer_weight
FROM channel_weights
