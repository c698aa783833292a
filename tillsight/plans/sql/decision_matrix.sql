-- current lines --
, c AS (SELECT store_id, category,
               COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE), 0) AS a,
               COALESCE(CAST(SUM(quantity) AS DOUBLE), 0) AS q
        FROM cur WHERE category IS NOT NULL GROUP BY 1, 2)
, n AS (SELECT store_id, category,
               a / (CASE WHEN MAX(a) OVER (PARTITION BY store_id) <= 0 THEN 1 ELSE MAX(a) OVER (PARTITION BY store_id) END) * 100 AS na,
               q / (CASE WHEN MAX(q) OVER (PARTITION BY store_id) <= 0 THEN 1 ELSE MAX(q) OVER (PARTITION BY store_id) END) * 100 AS nq
        FROM c)
, w AS (SELECT store_id, category, na * 0.5 + nq * 0.5 AS weighted_total FROM n)
SELECT store_id, category, weighted_total,
       CAST(row_number() OVER (PARTITION BY store_id ORDER BY weighted_total DESC, category) AS INTEGER) AS rank,
       50.0 AS weight_pct,
       CASE WHEN weighted_total > 70 THEN 'green' WHEN weighted_total > 40 THEN 'amber' ELSE 'red' END AS band
FROM w
