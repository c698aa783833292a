-- current lines --
, v AS (SELECT store_id, category, COALESCE(SUM(CAST(total_amount AS DECIMAL(20,2))), 0) AS v
        FROM cur WHERE category IS NOT NULL GROUP BY 1, 2)
, t AS (SELECT store_id, SUM(v) AS total FROM v GROUP BY 1)
, h AS (SELECT store_id, CAST(SUM(CAST(v * v AS DECIMAL(38,4))) AS DOUBLE) * 10000.0
                          / (CAST(ANY_VALUE(total) AS DOUBLE) * CAST(ANY_VALUE(total) AS DOUBLE)) AS hhi
        FROM v JOIN t USING (store_id) WHERE total <> 0 GROUP BY 1)
, s AS (SELECT DISTINCT store_id FROM cur)
, x AS (SELECT s.store_id, st.store_name, st.region, COALESCE(h.hhi, 0) AS hhi,
               CASE WHEN h.hhi IS NULL THEN 'N/A'
                    WHEN h.hhi > 2500 THEN 'Highly Concentrated — significant dependency risk'
                    WHEN h.hhi > 1500 THEN 'Moderately Concentrated — some dependency risk'
                    ELSE 'Well Diversified — low concentration risk' END AS band
        FROM s LEFT JOIN h USING (store_id) LEFT JOIN stores st ON st.store_id = s.store_id)
SELECT store_id, store_name, region, hhi, band,
       CAST(row_number() OVER (ORDER BY hhi DESC, store_id) AS INTEGER) AS rank_overall,
       CAST(row_number() OVER (PARTITION BY region ORDER BY hhi DESC, store_id) AS INTEGER) AS rank_in_region,
       CASE WHEN MAX(hhi) OVER (PARTITION BY region) > 0 THEN hhi / MAX(hhi) OVER (PARTITION BY region) * 100 ELSE 0 END AS share_of_region_top
FROM x
