-- current lines --
, m AS (
  SELECT store_id, strftime(sold_at, '%Y-%m') AS period,
         COALESCE(CAST(SUM(quantity) AS DOUBLE), 0) AS q,
         COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE), 0) AS a
  FROM cur WHERE sold_at IS NOT NULL GROUP BY 1, 2
), ax AS (SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY period) - 1 AS INTEGER) AS period_idx FROM m)
SELECT store_id, period, period_idx, 'quantity' AS measure, q AS value FROM ax
UNION ALL SELECT store_id, period, period_idx, 'total_amount', a FROM ax
