-- current lines --
, l AS (SELECT store_id, strftime(sold_at, '%G-W%V') AS week, customer_id, category, CAST(total_amount AS DECIMAL(20,2)) AS amount
        FROM cur WHERE sold_at IS NOT NULL
          AND store_id IN (SELECT store_id FROM reporting_plans WHERE lower(regexp_replace(frequency, '^\s+|\s+$', '', 'g')) = 'weekly'))
, c AS (SELECT store_id, week, category, COALESCE(SUM(amount), 0) AS amount FROM l WHERE category IS NOT NULL GROUP BY 1, 2, 3)
, top AS (SELECT store_id, week, category FROM c
          QUALIFY row_number() OVER (PARTITION BY store_id, week ORDER BY amount DESC, category) = 1)
SELECT l.store_id, l.week, COUNT(*) AS n_lines, CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS amount,
       COUNT(DISTINCT customer_id) AS n_customers, any_value(top.category) AS top_category
FROM l LEFT JOIN top ON top.store_id = l.store_id AND top.week = l.week
GROUP BY 1, 2
