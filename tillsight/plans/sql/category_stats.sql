-- current lines --
, long AS (
  SELECT store_id, 'category' AS dimension, category AS value, quantity, total_amount FROM cur
  UNION ALL SELECT store_id, 'payment_mode', payment_mode, quantity, total_amount FROM cur
), g AS (
  SELECT store_id, dimension, value AS category, COUNT(*) AS n,
         COALESCE(CAST(SUM(quantity) AS DOUBLE), 0) AS q_sum,
         CAST(SUM(quantity) AS DOUBLE) / NULLIF(COUNT(quantity), 0) AS q_mean,
         CASE WHEN COUNT(quantity) < 2 THEN 0 ELSE SQRT(GREATEST(CAST(CAST(COUNT(quantity) AS DECIMAL(38,0)) * CAST(SUM(CAST(quantity AS DECIMAL(20,0)) * CAST(quantity AS DECIMAL(20,0))) AS DECIMAL(38,4)) - SUM(CAST(quantity AS DECIMAL(20,0))) * SUM(CAST(quantity AS DECIMAL(20,0))) AS DOUBLE) / CAST(CAST(COUNT(quantity) AS DECIMAL(38,0)) * (CAST(COUNT(quantity) AS DECIMAL(38,0)) - 1) AS DOUBLE), 0)) END AS q_std,
         COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE), 0) AS a_sum,
         CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) / NULLIF(COUNT(total_amount), 0) AS a_mean,
         CASE WHEN COUNT(total_amount) < 2 THEN 0 ELSE SQRT(GREATEST(CAST(CAST(COUNT(total_amount) AS DECIMAL(38,0)) * CAST(SUM(CAST(total_amount AS DECIMAL(20,2)) * CAST(total_amount AS DECIMAL(20,2))) AS DECIMAL(38,4)) - SUM(CAST(total_amount AS DECIMAL(20,2))) * SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) / CAST(CAST(COUNT(total_amount) AS DECIMAL(38,0)) * (CAST(COUNT(total_amount) AS DECIMAL(38,0)) - 1) AS DOUBLE), 0)) END AS a_std
  FROM long WHERE value IS NOT NULL GROUP BY 1, 2, 3
)
SELECT store_id, dimension, category, 'quantity' AS measure, n, q_sum AS sum, q_mean AS mean, q_std AS std FROM g
UNION ALL
SELECT store_id, dimension, category, 'total_amount', n, a_sum, a_mean, a_std FROM g
