-- current lines --
, m AS (SELECT store_id, strftime(sold_at, '%Y-%m') AS period,
               COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE), 0) AS actual
        FROM cur WHERE sold_at IS NOT NULL GROUP BY 1, 2)
SELECT store_id, period, CAST(row_number() OVER (PARTITION BY store_id ORDER BY period) - 1 AS INTEGER) AS period_idx,
       actual, AVG(actual) OVER (PARTITION BY store_id ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM m
