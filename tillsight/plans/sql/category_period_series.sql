-- current lines --
, lines AS (SELECT store_id, category, strftime(sold_at, '%Y-%m') AS period, total_amount FROM cur WHERE sold_at IS NOT NULL)
, ax AS (
  SELECT store_id, period, CAST(row_number() OVER (PARTITION BY store_id ORDER BY period) - 1 AS INTEGER) AS period_idx
  FROM (SELECT DISTINCT store_id, period FROM lines)
), cats AS (SELECT DISTINCT store_id, category FROM lines WHERE category IS NOT NULL)
, sums AS (SELECT store_id, category, period, SUM(CAST(total_amount AS DECIMAL(20,2))) AS v FROM lines GROUP BY 1, 2, 3)
, bare AS (SELECT DISTINCT store_id FROM lines WHERE store_id NOT IN (SELECT store_id FROM cats))
SELECT c.store_id, c.category, a.period, a.period_idx, COALESCE(CAST(s.v AS DOUBLE), 0) AS value
FROM cats c JOIN ax a USING (store_id)
LEFT JOIN sums s ON s.store_id = c.store_id AND s.category = c.category AND s.period = a.period
UNION ALL
SELECT a.store_id, 'Overall', a.period, a.period_idx,
       COALESCE((SELECT CAST(SUM(CAST(l.total_amount AS DECIMAL(20,2))) AS DOUBLE) FROM lines l
                 WHERE l.store_id = a.store_id AND l.period = a.period), 0)
FROM ax a JOIN bare USING (store_id)
