-- current lines --
, l AS (SELECT item_id, quantity, CAST(sold_at AS DATE) AS day FROM cur
        WHERE sold_at IS NOT NULL AND item_id IS NOT NULL AND quantity IS NOT NULL)
, span AS (SELECT CAST(MAX(day) - MIN(day) + 1 AS INTEGER) AS n_days FROM l)
, d AS (SELECT item_id, day, SUM(quantity) AS q FROM l GROUP BY 1, 2)
, per AS (SELECT item_id, COUNT(*) AS selling_days, SUM(q) AS total_quantity,
                 SUM(CAST(q AS HUGEINT) * q) AS sq FROM d GROUP BY 1)
SELECT s.item_id, COALESCE(span.n_days, 0) AS n_days, CAST(COALESCE(per.selling_days, 0) AS INTEGER) AS selling_days,
       CAST(COALESCE(per.total_quantity, 0) AS BIGINT) AS total_quantity,
       CASE WHEN span.n_days > 0 THEN CAST(COALESCE(per.total_quantity, 0) AS DOUBLE) / span.n_days ELSE 0 END AS daily_demand,
       CASE WHEN span.n_days >= 2 THEN SQRT(GREATEST(
            (CAST(span.n_days AS DOUBLE) * CAST(COALESCE(per.sq, 0) AS DOUBLE)
             - POWER(CAST(COALESCE(per.total_quantity, 0) AS DOUBLE), 2))
            / (CAST(span.n_days AS DOUBLE) * (span.n_days - 1)), 0)) ELSE 0 END AS demand_std
FROM stock_items s CROSS JOIN span LEFT JOIN per ON per.item_id = s.item_id
