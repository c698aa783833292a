-- current lines --
, g AS (SELECT store_id, category,
               CAST(SUM(quantity) AS DOUBLE) / NULLIF(COUNT(quantity), 0) AS qm,
               CASE WHEN COUNT(quantity) < 2 THEN 0 ELSE SQRT(GREATEST(CAST(CAST(COUNT(quantity) AS DECIMAL(38,0)) * CAST(SUM(CAST(quantity AS DECIMAL(20,0)) * CAST(quantity AS DECIMAL(20,0))) AS DECIMAL(38,4)) - SUM(CAST(quantity AS DECIMAL(20,0))) * SUM(CAST(quantity AS DECIMAL(20,0))) AS DOUBLE) / CAST(CAST(COUNT(quantity) AS DECIMAL(38,0)) * (CAST(COUNT(quantity) AS DECIMAL(38,0)) - 1) AS DOUBLE), 0)) END AS qs,
               CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) / NULLIF(COUNT(total_amount), 0) AS am,
               CASE WHEN COUNT(total_amount) < 2 THEN 0 ELSE SQRT(GREATEST(CAST(CAST(COUNT(total_amount) AS DECIMAL(38,0)) * CAST(SUM(CAST(total_amount AS DECIMAL(20,2)) * CAST(total_amount AS DECIMAL(20,2))) AS DECIMAL(38,4)) - SUM(CAST(total_amount AS DECIMAL(20,2))) * SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) / CAST(CAST(COUNT(total_amount) AS DECIMAL(38,0)) * (CAST(COUNT(total_amount) AS DECIMAL(38,0)) - 1) AS DOUBLE), 0)) END AS ast
        FROM cur WHERE category IS NOT NULL GROUP BY 1, 2)
, l AS (SELECT store_id, category, 'quantity' AS measure, CASE WHEN qm > 0 THEN qs / qm * 100 ELSE 0 END AS cv FROM g
        UNION ALL SELECT store_id, category, 'total_amount', CASE WHEN am > 0 THEN ast / am * 100 ELSE 0 END FROM g)
SELECT store_id, 'high_variance' AS type, category, measure, 'low' AS severity, cv AS value,
       category || ' has high ' || measure || ' variability (CV: ' || printf('%.1f', cv) || '%)' AS message
FROM l WHERE cv > 30
