-- current lines --
, v AS (SELECT item_id, COALESCE(SUM(CAST(total_amount AS DECIMAL(20,2))), 0) AS v
        FROM cur WHERE item_id IS NOT NULL GROUP BY 1)
, i AS (SELECT s.category, v.item_id, v.v, SUM(v.v) OVER (PARTITION BY s.category) AS total
        FROM v JOIN stock_items s USING (item_id))
, r AS (SELECT category, item_id, v, total,
               CAST(row_number() OVER (PARTITION BY category ORDER BY v DESC, item_id) AS INTEGER) AS rank,
               CAST(v AS DOUBLE) AS value, CAST(v AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS pct
        FROM i WHERE total <> 0)
, c AS (SELECT *, CAST(SUM(v) OVER (PARTITION BY category ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
                    / CAST(total AS DOUBLE) * 100 AS cumulative_pct FROM r)
SELECT category, item_id, rank, value, pct, cumulative_pct,
       CASE WHEN cumulative_pct <= 80 THEN 'A' WHEN cumulative_pct <= 95 THEN 'B' ELSE 'C' END AS tier
FROM c
