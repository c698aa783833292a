-- current lines --
, lines AS (SELECT strftime(sold_at, '%Y-%m') AS period, total_amount FROM cur WHERE sold_at IS NOT NULL)
, ax AS (SELECT period, row_number() OVER (ORDER BY period) - 1 AS i, COUNT(*) OVER () AS n
         FROM (SELECT DISTINCT period FROM lines))
, h AS (SELECT COALESCE(CAST(SUM(CASE WHEN a.i < a.n // 2 THEN CAST(l.total_amount AS DECIMAL(20,2)) END) AS DOUBLE), 0) AS p1,
               COALESCE(CAST(SUM(CASE WHEN a.i >= a.n // 2 THEN CAST(l.total_amount AS DECIMAL(20,2)) END) AS DOUBLE), 0) AS p2,
               ANY_VALUE(a.n) AS n
        FROM lines l JOIN ax a USING (period))
, lab AS (SELECT MIN(period) AS q0, MAX(CASE WHEN i < n // 2 THEN period END) AS q1,
                 MIN(CASE WHEN i >= n // 2 THEN period END) AS q2, MAX(period) AS q3 FROM ax)
SELECT 'Overall' AS category, p1 AS period_1, p2 AS period_2,
       CASE WHEN p1 > 0 THEN (p2 - p1) / p1 * 100 ELSE 0 END AS change_pct,
       CASE WHEN (CASE WHEN p1 > 0 THEN (p2 - p1) / p1 * 100 ELSE 0 END) > 10 THEN 'Accelerating'
            WHEN (CASE WHEN p1 > 0 THEN (p2 - p1) / p1 * 100 ELSE 0 END) < -10 THEN 'Decelerating' ELSE 'Stable' END AS momentum,
       q0 || '–' || q1 AS label_1, q2 || '–' || q3 AS label_2
FROM h, lab WHERE n >= 2
