-- current lines --
, v AS (
  SELECT store_id, category, COALESCE(SUM(CAST(total_amount AS DECIMAL(20,2))), 0) AS v
  FROM cur WHERE category IS NOT NULL GROUP BY 1, 2
)
SELECT store_id,
       arg_min(category, (-v, category)) AS top,
       arg_min(category, (v, category)) AS bottom
FROM v GROUP BY store_id
