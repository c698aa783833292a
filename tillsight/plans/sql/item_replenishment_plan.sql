WITH d AS -- include item_daily_demand --
, j AS (SELECT s.item_id, s.category, s.order_cost AS oc, s.holding_cost AS hc, s.lead_days AS L,
               s.service_pct AS p, s.annual_demand AS plan, d.daily_demand AS dd, d.demand_std AS sd,
               d.daily_demand * 365 AS obs
        FROM stock_items s LEFT JOIN d USING (item_id))
, z AS (SELECT *, COALESCE(obs > 0 AND oc > 0 AND hc > 0, false) AS ev,
               L IS NOT NULL AND p IS NOT NULL AND L >= 0 AS rv,
               CASE WHEN p <= 90 THEN 1.28 WHEN p <= 95 THEN 1.28 + (1.645 - 1.28) * (p - 90) / 5
                    WHEN p <= 99 THEN 1.645 + (2.33 - 1.645) * (p - 95) / 4 ELSE 2.33 END AS zz
        FROM j)
SELECT item_id, category, obs AS observed_annual, ev AS eoq_valid,
       CASE WHEN ev THEN SQRT(2.0 * obs * oc / hc) END AS eoq,
       CASE WHEN ev THEN obs / SQRT(2.0 * obs * oc / hc) END AS orders_per_year,
       CASE WHEN ev THEN SQRT(2.0 * obs * oc / hc) / 2 * hc + obs / SQRT(2.0 * obs * oc / hc) * oc END AS total_cost,
       CASE WHEN rv THEN zz * sd * SQRT(L) END AS safety_stock,
       CASE WHEN rv THEN dd * L + zz * sd * SQRT(L) END AS reorder_point,
       CASE WHEN plan > 0 THEN (obs - plan) / plan * 100 END AS demand_gap_pct
FROM z
