-- current lines --
, long AS (SELECT store_id, 'category' AS dimension, category AS value, total_amount FROM cur
           UNION ALL SELECT store_id, 'payment_mode', payment_mode, total_amount FROM cur)
, v AS (SELECT store_id, dimension, value, COALESCE(SUM(CAST(total_amount AS DECIMAL(20,2))), 0) AS v
        FROM long WHERE value IS NOT NULL GROUP BY 1, 2, 3)
, t AS (SELECT store_id, dimension, SUM(v) AS total, COUNT(*) AS n FROM v GROUP BY 1, 2)
, sh AS (SELECT v.store_id, v.dimension, value, CAST(v AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS share
         FROM v JOIN t USING (store_id, dimension) WHERE total <> 0)
, sq AS (SELECT v.store_id, v.dimension,
                CAST(SUM(CAST(v * v AS DECIMAL(38,4))) AS DOUBLE) * 10000.0
                  / (CAST(ANY_VALUE(total) AS DOUBLE) * CAST(ANY_VALUE(total) AS DOUBLE)) AS hhi
         FROM v JOIN t USING (store_id, dimension) WHERE total <> 0 GROUP BY 1, 2)
, h AS (SELECT store_id, dimension, ANY_VALUE(sq.hhi) AS hhi, arg_min(value, (-share, value)) AS top_value,
               MAX(share) AS top_share FROM sh JOIN sq USING (store_id, dimension) GROUP BY 1, 2)
, seg AS (SELECT DISTINCT store_id, d.dimension FROM cur, (VALUES ('category'), ('payment_mode')) d(dimension))
SELECT seg.store_id, seg.dimension, COALESCE(t.n, 0) AS n_values, COALESCE(h.hhi, 0) AS hhi,
       CASE WHEN h.hhi IS NULL THEN 'N/A'
            WHEN h.hhi > 2500 THEN 'Highly Concentrated — significant dependency risk'
            WHEN h.hhi > 1500 THEN 'Moderately Concentrated — some dependency risk'
            ELSE 'Well Diversified — low concentration risk' END AS band,
       h.top_value, h.top_share
FROM seg LEFT JOIN t USING (store_id, dimension) LEFT JOIN h USING (store_id, dimension)
