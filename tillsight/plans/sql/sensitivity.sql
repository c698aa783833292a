-- current lines --
, c AS (SELECT store_id, category,
               COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE), 0) AS value,
               CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) / NULLIF(COUNT(total_amount), 0) AS mean,
               CASE WHEN COUNT(total_amount) < 2 THEN 0 ELSE SQRT(GREATEST(CAST(CAST(COUNT(total_amount) AS DECIMAL(38,0)) * CAST(SUM(CAST(total_amount AS DECIMAL(20,2)) * CAST(total_amount AS DECIMAL(20,2))) AS DECIMAL(38,4)) - SUM(CAST(total_amount AS DECIMAL(20,2))) * SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) / CAST(CAST(COUNT(total_amount) AS DECIMAL(38,0)) * (CAST(COUNT(total_amount) AS DECIMAL(38,0)) - 1) AS DOUBLE), 0)) END AS std
        FROM cur WHERE category IS NOT NULL GROUP BY 1, 2)
, t AS (SELECT store_id, COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE), 0) AS total FROM cur GROUP BY 1)
, b AS (SELECT c.store_id, category, value,
               CASE WHEN total > 0 THEN value / total * 100 ELSE 0 END AS share_pct,
               CASE WHEN mean > 0 THEN std / mean * 100 ELSE 0 END AS cv
        FROM c JOIN t USING (store_id))
, s AS (SELECT *, value * 0.1 AS impact, share_pct * (1 + cv / 100) AS score FROM b)
SELECT store_id, category, value, share_pct, cv, impact, score,
       CASE WHEN MAX(score) OVER (PARTITION BY store_id) > 0 THEN score / MAX(score) OVER (PARTITION BY store_id) * 100 ELSE 0 END AS relative_pct,
       CASE WHEN cv > 30 THEN 'red' WHEN cv > 15 THEN 'amber' ELSE 'green' END AS cv_band,
       CAST(row_number() OVER (PARTITION BY store_id ORDER BY score DESC, category) AS INTEGER) AS rank
FROM s
