-- current lines --
SELECT c.purchase_id,
       CASE WHEN c.sold_at IS NULL THEN 'missing_sold_at'
            WHEN c.quantity IS NULL THEN 'missing_quantity'
            WHEN c.total_amount IS NULL THEN 'missing_amount'
            WHEN c.store_id NOT IN (SELECT store_id FROM stores) THEN 'unknown_store'
            WHEN c.item_id IS NOT NULL AND c.item_id NOT IN (SELECT item_id FROM stock_items) THEN 'unknown_item'
            ELSE 'clean' END AS status,
       c.store_id, c.item_id, c.customer_id,
       nfc_normalize(regexp_replace(c.category, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS category,
       regexp_replace(c.payment_mode, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS payment_mode,
       c.quantity, c.total_amount, strftime(c.sold_at, '%Y-%m') AS period, c.sold_at, c.loaded_at
FROM cur c
