-- current lines --
SELECT 'quantity' AS measure, COUNT(quantity) AS n,
       CAST(SUM(quantity) AS DOUBLE) / NULLIF(COUNT(quantity), 0) AS mean,
       CAST(median(quantity) AS DOUBLE) AS median,
       CASE WHEN COUNT(quantity) = 0 THEN NULL WHEN COUNT(quantity) < 2 THEN 0 ELSE SQRT(GREATEST(CAST(CAST(COUNT(quantity) AS DECIMAL(38,0)) * CAST(SUM(CAST(quantity AS DECIMAL(20,0)) * CAST(quantity AS DECIMAL(20,0))) AS DECIMAL(38,4)) - SUM(CAST(quantity AS DECIMAL(20,0))) * SUM(CAST(quantity AS DECIMAL(20,0))) AS DOUBLE) / CAST(CAST(COUNT(quantity) AS DECIMAL(38,0)) * (CAST(COUNT(quantity) AS DECIMAL(38,0)) - 1) AS DOUBLE), 0)) END AS std,
       CAST(MIN(quantity) AS DOUBLE) AS min, CAST(MAX(quantity) AS DOUBLE) AS max,
       CAST(SUM(quantity) AS DOUBLE) AS sum
FROM cur
UNION ALL
SELECT 'total_amount', COUNT(total_amount),
       CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) / NULLIF(COUNT(total_amount), 0),
       CAST(median(total_amount) AS DOUBLE),
       CASE WHEN COUNT(total_amount) = 0 THEN NULL WHEN COUNT(total_amount) < 2 THEN 0 ELSE SQRT(GREATEST(CAST(CAST(COUNT(total_amount) AS DECIMAL(38,0)) * CAST(SUM(CAST(total_amount AS DECIMAL(20,2)) * CAST(total_amount AS DECIMAL(20,2))) AS DECIMAL(38,4)) - SUM(CAST(total_amount AS DECIMAL(20,2))) * SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) / CAST(CAST(COUNT(total_amount) AS DECIMAL(38,0)) * (CAST(COUNT(total_amount) AS DECIMAL(38,0)) - 1) AS DOUBLE), 0)) END,
       MIN(total_amount), MAX(total_amount),
       CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE)
FROM cur
