-- current lines --
, cats AS (SELECT DISTINCT store_id, category FROM cur WHERE category IS NOT NULL)
, modes AS (SELECT DISTINCT store_id, payment_mode FROM cur WHERE payment_mode IS NOT NULL)
, s AS (SELECT store_id, category, payment_mode, SUM(CAST(total_amount AS DECIMAL(20,2))) AS v FROM cur GROUP BY 1, 2, 3)
SELECT c.store_id, c.category, m.payment_mode, COALESCE(CAST(s.v AS DOUBLE), 0) AS value
FROM cats c JOIN modes m USING (store_id)
LEFT JOIN s ON s.store_id = c.store_id AND s.category = c.category AND s.payment_mode = m.payment_mode
