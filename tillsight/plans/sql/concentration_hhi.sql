-- current lines --
, v AS (SELECT store_id, category, COALESCE(SUM(CAST(total_amount AS DECIMAL(20,2))), 0) AS v
        FROM cur WHERE category IS NOT NULL GROUP BY 1, 2)
, t AS (SELECT store_id, SUM(v) AS total, COUNT(*) AS n FROM v GROUP BY 1)
, h AS (SELECT store_id, CAST(SUM(CAST(v * v AS DECIMAL(38,4))) AS DOUBLE) * 10000.0
                          / (CAST(ANY_VALUE(total) AS DOUBLE) * CAST(ANY_VALUE(total) AS DOUBLE)) AS hhi
        FROM v JOIN t USING (store_id) WHERE total <> 0 GROUP BY 1)
, s AS (SELECT DISTINCT store_id FROM cur)
SELECT s.store_id, COALESCE(t.n, 0) AS n_categories, COALESCE(h.hhi, 0) AS hhi,
       CASE WHEN h.hhi IS NULL THEN 'N/A'
            WHEN h.hhi > 2500 THEN 'Highly Concentrated — significant dependency risk'
            WHEN h.hhi > 1500 THEN 'Moderately Concentrated — some dependency risk'
            ELSE 'Well Diversified — low concentration risk' END AS band,
       LEAST(COALESCE(h.hhi, 0) / 100, 100) AS gauge_pct
FROM s LEFT JOIN t USING (store_id) LEFT JOIN h USING (store_id)
