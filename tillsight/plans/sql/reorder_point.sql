-- current lines --
, l AS (SELECT item_id, quantity, CAST(sold_at AS DATE) AS day FROM cur
        WHERE sold_at IS NOT NULL AND item_id IS NOT NULL AND quantity IS NOT NULL)
, span AS (SELECT CAST(MAX(day) - MIN(day) + 1 AS DOUBLE) AS nd FROM l)
, d AS (SELECT item_id, day, SUM(quantity) AS q FROM l GROUP BY 1, 2)
, per AS (SELECT item_id, CAST(SUM(q) AS DOUBLE) AS s, CAST(SUM(CAST(q AS HUGEINT) * q) AS DOUBLE) AS sq FROM d GROUP BY 1)
, dm AS (SELECT s.item_id, s.lead_days AS L, s.service_pct AS p,
                COALESCE(per.s, 0) / span.nd AS d,
                CASE WHEN span.nd >= 2 THEN SQRT(GREATEST((span.nd * COALESCE(per.sq, 0) - POWER(COALESCE(per.s, 0), 2))
                                                          / (span.nd * (span.nd - 1)), 0)) ELSE 0 END AS sd
         FROM stock_items s CROSS JOIN span LEFT JOIN per ON per.item_id = s.item_id)
, z AS (SELECT *, L IS NOT NULL AND p IS NOT NULL AND L >= 0 AS valid,
               CASE WHEN p <= 90 THEN 1.28 WHEN p <= 95 THEN 1.28 + (1.645 - 1.28) * (p - 90) / 5
                    WHEN p <= 99 THEN 1.645 + (2.33 - 1.645) * (p - 95) / 4 ELSE 2.33 END AS zz
        FROM dm)
SELECT item_id, COALESCE(valid, false) AS valid, d AS daily_demand, sd AS demand_std,
       CASE WHEN valid THEN zz END AS z,
       CASE WHEN valid THEN zz * sd * SQRT(L) END AS safety_stock,
       CASE WHEN valid THEN d * L + zz * sd * SQRT(L) END AS reorder_point
FROM z
