-- current lines --
, long AS (
  SELECT store_id, 'category' AS dimension, category AS value, total_amount FROM cur
  UNION ALL SELECT store_id, 'payment_mode', payment_mode, total_amount FROM cur
), g AS (
  SELECT store_id, dimension, value AS category,
         COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE), 0) AS s,
         CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) / NULLIF(COUNT(total_amount), 0) AS m
  FROM long WHERE value IS NOT NULL GROUP BY 1, 2, 3
)
SELECT store_id, dimension, category, 'sum' AS agg, s AS value FROM g
UNION ALL SELECT store_id, dimension, category, 'mean', m FROM g
