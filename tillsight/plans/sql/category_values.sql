-- current lines --
, long AS (
  SELECT 'category' AS dimension, category AS value FROM cur
  UNION ALL SELECT 'payment_mode', payment_mode FROM cur
), c AS (SELECT dimension, value AS category, COUNT(*) AS n_lines FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT dimension, category,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY category COLLATE "binary") - 1 AS INTEGER) AS position,
       n_lines
FROM c
