SELECT item_id,
       (fixed_cost IS NOT NULL AND unit_cost IS NOT NULL AND buy_price IS NOT NULL AND volume IS NOT NULL) AS valid,
       CASE WHEN fixed_cost IS NOT NULL AND unit_cost IS NOT NULL AND buy_price IS NOT NULL AND volume IS NOT NULL
            THEN fixed_cost + unit_cost * volume END AS make_cost,
       CASE WHEN fixed_cost IS NOT NULL AND unit_cost IS NOT NULL AND buy_price IS NOT NULL AND volume IS NOT NULL
            THEN buy_price * volume END AS buy_cost,
       CASE WHEN fixed_cost IS NULL OR unit_cost IS NULL OR buy_price IS NULL OR volume IS NULL THEN NULL
            WHEN fixed_cost + unit_cost * volume < buy_price * volume THEN 'MAKE'
            WHEN buy_price * volume < fixed_cost + unit_cost * volume THEN 'BUY'
            ELSE 'INDIFFERENT' END AS decision
FROM stock_items
