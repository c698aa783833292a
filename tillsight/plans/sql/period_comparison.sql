-- current lines --
, lines AS (SELECT store_id, category, strftime(sold_at, '%Y-%m') AS period, total_amount FROM cur WHERE sold_at IS NOT NULL)
, ax AS (SELECT store_id, period, row_number() OVER (PARTITION BY store_id ORDER BY period) - 1 AS i,
                COUNT(*) OVER (PARTITION BY store_id) AS n
         FROM (SELECT DISTINCT store_id, period FROM lines))
, lab AS (SELECT store_id, MIN(period) AS p0, MAX(CASE WHEN i < n // 2 THEN period END) AS p1,
                 MIN(CASE WHEN i >= n // 2 THEN period END) AS p2, MAX(period) AS p3
          FROM ax WHERE n >= 2 GROUP BY 1)
, cats AS (SELECT DISTINCT store_id, category FROM lines WHERE category IS NOT NULL)
, h AS (SELECT l.store_id, l.category,
               SUM(CASE WHEN a.i < a.n // 2 THEN CAST(l.total_amount AS DECIMAL(20,2)) END) AS h1,
               SUM(CASE WHEN a.i >= a.n // 2 THEN CAST(l.total_amount AS DECIMAL(20,2)) END) AS h2
        FROM lines l JOIN ax a ON a.store_id = l.store_id AND a.period = l.period
        WHERE l.category IS NOT NULL GROUP BY 1, 2)
, r AS (SELECT c.store_id, c.category, COALESCE(CAST(h.h1 AS DOUBLE), 0) AS period_1,
               COALESCE(CAST(h.h2 AS DOUBLE), 0) AS period_2, lab.p0, lab.p1, lab.p2, lab.p3
        FROM cats c JOIN lab USING (store_id) LEFT JOIN h ON h.store_id = c.store_id AND h.category = c.category)
SELECT store_id, category, period_1, period_2,
       CASE WHEN period_1 > 0 THEN (period_2 - period_1) / period_1 * 100 ELSE 0 END AS change_pct,
       CASE WHEN (CASE WHEN period_1 > 0 THEN (period_2 - period_1) / period_1 * 100 ELSE 0 END) > 10 THEN 'Accelerating'
            WHEN (CASE WHEN period_1 > 0 THEN (period_2 - period_1) / period_1 * 100 ELSE 0 END) < -10 THEN 'Decelerating'
            ELSE 'Stable' END AS momentum,
       p0 || '–' || p1 AS label_1, p2 || '–' || p3 AS label_2
FROM r
