SELECT item_id, COALESCE(fixed_cost IS NOT NULL AND price > unit_cost, false) AS valid,
       CASE WHEN fixed_cost IS NOT NULL AND price > unit_cost THEN fixed_cost / (price - unit_cost) END AS units,
       CASE WHEN fixed_cost IS NOT NULL AND price > unit_cost THEN fixed_cost / (price - unit_cost) * price END AS revenue
FROM stock_items
