SELECT item_id,
       COALESCE(annual_demand > 0 AND order_cost > 0 AND holding_cost > 0, false) AS valid,
       CASE WHEN annual_demand > 0 AND order_cost > 0 AND holding_cost > 0
            THEN SQRT(2.0 * annual_demand * order_cost / holding_cost) END AS eoq,
       CASE WHEN annual_demand > 0 AND order_cost > 0 AND holding_cost > 0
            THEN annual_demand / SQRT(2.0 * annual_demand * order_cost / holding_cost) END AS orders_per_year,
       CASE WHEN annual_demand > 0 AND order_cost > 0 AND holding_cost > 0
            THEN SQRT(2.0 * annual_demand * order_cost / holding_cost) / 2 * holding_cost
               + annual_demand / SQRT(2.0 * annual_demand * order_cost / holding_cost) * order_cost END AS total_cost
FROM stock_items
