-- current lines --
, c AS (SELECT store_id, category,
               COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE), 0) AS a,
               COALESCE(CAST(SUM(quantity) AS DOUBLE), 0) AS q
        FROM cur WHERE category IS NOT NULL GROUP BY 1, 2)
, long AS (SELECT store_id, category, 'total_amount' AS measure, a AS raw FROM c
           UNION ALL SELECT store_id, category, 'quantity', q FROM c)
SELECT store_id, category, measure, raw,
       raw / (CASE WHEN MAX(raw) OVER (PARTITION BY store_id, measure) <= 0 THEN 1
                   ELSE MAX(raw) OVER (PARTITION BY store_id, measure) END) * 100 AS normalized
FROM long
