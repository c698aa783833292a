-- current lines --
, lines AS (SELECT store_id, category, strftime(sold_at, '%Y-%m') AS period, total_amount FROM cur WHERE sold_at IS NOT NULL)
, ax AS (SELECT store_id, period, row_number() OVER (PARTITION BY store_id ORDER BY period) - 1 AS period_idx
         FROM (SELECT DISTINCT store_id, period FROM lines))
, cats AS (SELECT DISTINCT store_id, category FROM lines WHERE category IS NOT NULL)
, sums AS (SELECT store_id, category, period, SUM(CAST(total_amount AS DECIMAL(20,2))) AS v FROM lines GROUP BY 1, 2, 3)
, s AS (SELECT c.store_id, c.category, a.period, a.period_idx, COALESCE(CAST(s.v AS DOUBLE), 0) AS v
        FROM cats c JOIN ax a USING (store_id)
        LEFT JOIN sums s ON s.store_id = c.store_id AND s.category = c.category AND s.period = a.period)
, g0 AS (SELECT *, lag(v) OVER w AS pv FROM s WINDOW w AS (PARTITION BY store_id, category ORDER BY period_idx))
, g AS (SELECT store_id, category, period_idx, period,
               CASE WHEN pv > 0 THEN (v - pv) / pv * 100 ELSE 0 END AS growth_pct
        FROM g0 WHERE period_idx >= 1)
SELECT store_id, category, period,
       CASE WHEN growth_pct > 0 THEN 'growth_spike' ELSE 'growth_drop' END AS type,
       CASE WHEN abs(growth_pct) > 40 THEN 'high' ELSE 'medium' END AS severity, growth_pct
FROM g WHERE abs(growth_pct) > 25
