-- current lines --
, curr AS (SELECT c.* EXCLUDE (store_id), s.region AS store_id FROM cur c JOIN stores s ON s.store_id = c.store_id)
, lines AS (SELECT store_id, category, strftime(sold_at, '%Y-%m') AS period, total_amount FROM curr WHERE sold_at IS NOT NULL)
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
, c AS (SELECT store_id, category,
               COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE), 0) AS value,
               CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) / NULLIF(COUNT(total_amount), 0) AS mean,
               CASE WHEN COUNT(total_amount) < 2 THEN 0 ELSE SQRT(GREATEST(CAST(CAST(COUNT(total_amount) AS DECIMAL(38,0)) * CAST(SUM(CAST(total_amount AS DECIMAL(20,2)) * CAST(total_amount AS DECIMAL(20,2))) AS DECIMAL(38,4)) - SUM(CAST(total_amount AS DECIMAL(20,2))) * SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) / CAST(CAST(COUNT(total_amount) AS DECIMAL(38,0)) * (CAST(COUNT(total_amount) AS DECIMAL(38,0)) - 1) AS DOUBLE), 0)) END AS std
        FROM curr WHERE category IS NOT NULL GROUP BY 1, 2)
, t AS (SELECT store_id, COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE), 0) AS total FROM curr GROUP BY 1)
, gs AS (SELECT store_id, category, stddev_pop(growth_pct) AS gsd FROM g GROUP BY 1, 2)
, b AS (SELECT c.store_id, c.category,
               CASE WHEN total > 0 THEN value / total * 100 ELSE 0 END AS share_pct,
               CASE WHEN mean > 0 THEN std / mean * 100 ELSE 0 END AS cv, COALESCE(gs.gsd, 0) AS gsd
        FROM c JOIN t USING (store_id) LEFT JOIN gs ON gs.store_id = c.store_id AND gs.category = c.category)
, r AS (SELECT store_id, category, LEAST(cv / 50 * 40, 40) AS volatility_score,
               LEAST(share_pct / 30 * 30, 30) AS concentration_score, LEAST(gsd / 20 * 30, 30) AS growth_score,
               cv AS cv_pct, share_pct FROM b)
SELECT store_id AS region, category, volatility_score + concentration_score + growth_score AS risk_score,
       CASE WHEN volatility_score + concentration_score + growth_score > 60 THEN 'HIGH'
            WHEN volatility_score + concentration_score + growth_score > 30 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       volatility_score, concentration_score, growth_score, cv_pct, share_pct
FROM r
