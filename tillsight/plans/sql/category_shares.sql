-- current lines --
, v AS (SELECT store_id, category, COALESCE(SUM(CAST(total_amount AS DECIMAL(20,2))), 0) AS v
        FROM cur WHERE category IS NOT NULL GROUP BY 1, 2)
, t AS (SELECT store_id, SUM(v) AS total FROM v GROUP BY 1)
SELECT store_id, category, CAST(v AS DOUBLE) AS value, CAST(v AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS share
FROM v JOIN t USING (store_id) WHERE total <> 0
