-- current lines --
SELECT store_id, category, strftime(sold_at, '%Y-%m') AS period, COUNT(*) AS lines,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity,
       COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE), 0) AS amount,
       MAX(loaded_at) AS last_loaded_at
FROM cur WHERE sold_at IS NOT NULL GROUP BY 1, 2, 3
