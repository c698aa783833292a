WITH p AS (SELECT * FROM -- include parse_predictions --)
SELECT reply_id, run_id, product_no, COALESCE(product, 'Unknown') AS product, action,
       CASE WHEN action = 'increase_stock' THEN 'Increase Stock' ELSE 'Decrease Stock' END AS action_label,
       CASE WHEN action = 'increase_stock' THEN '🟢 STOCK INCREASE: ' ELSE '🔴 STOCK REDUCTION: ' END
         || COALESCE(product, 'Unknown') || ' — Action Required' AS subject,
       COALESCE(supplier_message, reasoning, 'Stock adjustment needed.') AS message, trend,
       COALESCE(predicted_change_percent, 0.0) AS change,
       printf('%+.1f', COALESCE(predicted_change_percent, 0.0)) || '%' AS change_text,
       COALESCE(product_confidence, 0.0) AS confidence
FROM p WHERE product_no >= 1 AND action IN ('increase_stock', 'decrease_stock')
