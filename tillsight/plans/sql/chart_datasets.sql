-- current lines --
, lines AS (SELECT store_id, payment_mode, strftime(sold_at, '%Y-%m') AS period, total_amount
            FROM cur WHERE sold_at IS NOT NULL)
, ax AS (SELECT store_id, period, row_number() OVER (PARTITION BY store_id ORDER BY period) - 1 AS period_idx
         FROM (SELECT DISTINCT store_id, period FROM lines))
, catidx AS (SELECT store_id, category,
                    row_number() OVER (PARTITION BY store_id ORDER BY category COLLATE "binary") - 1 AS ci
             FROM (SELECT DISTINCT store_id, category FROM cur WHERE category IS NOT NULL))
, modeidx AS (SELECT store_id, payment_mode,
                     row_number() OVER (PARTITION BY store_id ORDER BY payment_mode COLLATE "binary") - 1 AS mi
              FROM (SELECT DISTINCT store_id, payment_mode FROM cur WHERE payment_mode IS NOT NULL))
, bd AS (SELECT * FROM -- include category_breakdown --)
, modes_dated AS (SELECT DISTINCT store_id, payment_mode FROM lines WHERE payment_mode IS NOT NULL)
, mode_sums AS (SELECT store_id, payment_mode, period, SUM(CAST(total_amount AS DECIMAL(20,2))) AS v
                FROM lines GROUP BY 1, 2, 3)
, pts AS (
  SELECT b.store_id, 0 AS chart_no, 'bar' AS chart_type, 'total_amount' AS series, b.category AS label,
         c.ci AS label_idx, b.value
  FROM bd b JOIN catidx c ON c.store_id = b.store_id AND c.category = b.category
  WHERE b.dimension = 'category' AND b.agg = 'sum'
  UNION ALL
  SELECT store_id, 1, 'line', category, period, period_idx, value FROM -- include category_period_series --
  UNION ALL
  SELECT b.store_id, 2, 'pie', 'total_amount', b.category, c.ci, b.value
  FROM bd b JOIN catidx c ON c.store_id = b.store_id AND c.category = b.category
  WHERE b.dimension = 'category' AND b.agg = 'sum'
  UNION ALL
  SELECT x.store_id, 3, 'bar', x.payment_mode, x.category, c.ci, x.value
  FROM -- include category_crosstab -- x JOIN catidx c ON c.store_id = x.store_id AND c.category = x.category
  UNION ALL
  SELECT store_id, 4, 'line', category, period, period_idx, value FROM -- include category_quantity_series --
  UNION ALL
  SELECT b.store_id, 5, 'bar', 'total_amount', b.category, c.ci, b.value
  FROM bd b JOIN catidx c ON c.store_id = b.store_id AND c.category = b.category
  WHERE b.dimension = 'category' AND b.agg = 'mean'
  UNION ALL
  SELECT m.store_id, 6, 'bar', m.payment_mode, a.period, a.period_idx, COALESCE(CAST(s.v AS DOUBLE), 0)
  FROM modes_dated m JOIN ax a USING (store_id)
  LEFT JOIN mode_sums s ON s.store_id = m.store_id AND s.payment_mode = m.payment_mode AND s.period = a.period
  UNION ALL
  SELECT b.store_id, 7, 'doughnut', 'total_amount', b.category, i.mi, b.value
  FROM bd b JOIN modeidx i ON i.store_id = b.store_id AND i.payment_mode = b.category
  WHERE b.dimension = 'payment_mode' AND b.agg = 'sum'
  UNION ALL
  SELECT store_id, 8, 'radar', category, measure, CASE WHEN measure = 'total_amount' THEN 0 ELSE 1 END, normalized
  FROM -- include metric_scorecard --
  UNION ALL
  SELECT store_id, 9, 'line', category, step, period_idx - 1, growth_pct FROM -- include growth_rates --
)
SELECT store_id, CAST(chart_no AS INTEGER) AS chart_no, chart_type, series, label,
       CAST(label_idx AS INTEGER) AS label_idx, CAST(value AS DOUBLE) AS value
FROM pts
