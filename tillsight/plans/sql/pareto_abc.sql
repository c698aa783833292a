-- current lines --
, v AS (
  SELECT store_id, category, COALESCE(SUM(CAST(total_amount AS DECIMAL(20,2))), 0) AS v
  FROM cur WHERE category IS NOT NULL GROUP BY store_id, category
), t AS (SELECT store_id, SUM(v) AS total FROM v GROUP BY store_id)
, r AS (
  SELECT v.store_id, category, v, total, CAST(v AS DOUBLE) AS value,
         CAST(v AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS pct,
         CAST(row_number() OVER (PARTITION BY v.store_id ORDER BY v DESC, category) AS INTEGER) AS rank
  FROM v JOIN t USING (store_id) WHERE total <> 0
)
, c AS (
  SELECT *, CAST(SUM(v) OVER (PARTITION BY store_id ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
              / CAST(total AS DOUBLE) * 100 AS cumulative_pct
  FROM r
)
SELECT store_id, category, rank, value, pct, cumulative_pct,
       CASE WHEN cumulative_pct <= 80 THEN 'A' WHEN cumulative_pct <= 95 THEN 'B' ELSE 'C' END AS tier
FROM c
