-- current lines --
, v AS (SELECT s.region, c.category, COALESCE(SUM(CAST(c.total_amount AS DECIMAL(20,2))), 0) AS v
        FROM cur c JOIN stores s ON s.store_id = c.store_id WHERE c.category IS NOT NULL GROUP BY 1, 2)
, t AS (SELECT region, SUM(v) AS total FROM v GROUP BY 1)
, r AS (SELECT v.region, category, v, total, CAST(v AS DOUBLE) AS value,
               CAST(v AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS pct,
               CAST(row_number() OVER (PARTITION BY v.region ORDER BY v DESC, category) AS INTEGER) AS rank
        FROM v JOIN t USING (region) WHERE total <> 0)
, c AS (SELECT *, CAST(SUM(v) OVER (PARTITION BY region ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
                    / CAST(total AS DOUBLE) * 100 AS cumulative_pct FROM r)
SELECT region, category, rank, value, pct, cumulative_pct,
       CASE WHEN cumulative_pct <= 80 THEN 'A' WHEN cumulative_pct <= 95 THEN 'B' ELSE 'C' END AS tier
FROM c
