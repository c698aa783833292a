-- current lines --
, t AS (
  SELECT store_id, COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE), 0) AS total_1,
         COALESCE(CAST(SUM(quantity) AS DOUBLE), 0) AS total_2
  FROM cur GROUP BY store_id
)
SELECT store_id, total_1, total_2, CASE WHEN total_1 > 0 THEN total_2 / total_1 * 100 ELSE 0 END AS ratio,
       'Total total_amount' AS label_1, 'Total quantity' AS label_2, 'quantity/total_amount %' AS label_ratio
FROM t
