SELECT "column", CAST(position AS INTEGER) AS position, role FROM (
SELECT 'purchase_id' AS "column", 0 AS position, 'measure' AS role
UNION ALL
SELECT 'customer_id', 1,
       CASE WHEN COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND NOT (length(customer_id) <= 19
                 AND regexp_full_match(customer_id, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                 AND COALESCE(try_strptime(customer_id, '%Y-%m-%d %H:%M:%S'), try_strptime(customer_id, '%Y-%m-%d')) IS NOT NULL)) = 0 THEN 'time'
            WHEN COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND NOT (length(customer_id) <= 40
                 AND lower(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('january','february','march','april','may','june','july','august','september','october','november','december','jan','feb','mar','apr','jun','jul','aug','sep','oct','nov','dec'))) = 0 THEN 'time'
            WHEN COUNT(DISTINCT customer_id) <= 50 AND COUNT(DISTINCT customer_id) < COUNT(*) * 0.5 THEN 'category'
            ELSE 'ignored' END
FROM purchases
UNION ALL
SELECT 'store_id' AS "column", 2 AS position, 'measure' AS role
UNION ALL
SELECT 'item_id' AS "column", 3 AS position, 'measure' AS role
UNION ALL
SELECT 'category', 4,
       CASE WHEN COUNT(*) FILTER (WHERE category IS NOT NULL AND NOT (length(category) <= 19
                 AND regexp_full_match(category, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                 AND COALESCE(try_strptime(category, '%Y-%m-%d %H:%M:%S'), try_strptime(category, '%Y-%m-%d')) IS NOT NULL)) = 0 THEN 'time'
            WHEN COUNT(*) FILTER (WHERE category IS NOT NULL AND NOT (length(category) <= 40
                 AND lower(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('january','february','march','april','may','june','july','august','september','october','november','december','jan','feb','mar','apr','jun','jul','aug','sep','oct','nov','dec'))) = 0 THEN 'time'
            WHEN COUNT(DISTINCT category) <= 50 AND COUNT(DISTINCT category) < COUNT(*) * 0.5 THEN 'category'
            ELSE 'ignored' END
FROM purchases
UNION ALL
SELECT 'payment_mode', 5,
       CASE WHEN COUNT(*) FILTER (WHERE payment_mode IS NOT NULL AND NOT (length(payment_mode) <= 19
                 AND regexp_full_match(payment_mode, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                 AND COALESCE(try_strptime(payment_mode, '%Y-%m-%d %H:%M:%S'), try_strptime(payment_mode, '%Y-%m-%d')) IS NOT NULL)) = 0 THEN 'time'
            WHEN COUNT(*) FILTER (WHERE payment_mode IS NOT NULL AND NOT (length(payment_mode) <= 40
                 AND lower(trim(payment_mode, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('january','february','march','april','may','june','july','august','september','october','november','december','jan','feb','mar','apr','jun','jul','aug','sep','oct','nov','dec'))) = 0 THEN 'time'
            WHEN COUNT(DISTINCT payment_mode) <= 50 AND COUNT(DISTINCT payment_mode) < COUNT(*) * 0.5 THEN 'category'
            ELSE 'ignored' END
FROM purchases
UNION ALL
SELECT 'quantity' AS "column", 6 AS position, 'measure' AS role
UNION ALL
SELECT 'total_amount' AS "column", 7 AS position, 'measure' AS role
UNION ALL
SELECT 'month', 8,
       CASE WHEN COUNT(*) FILTER (WHERE month IS NOT NULL AND NOT (length(month) <= 19
                 AND regexp_full_match(month, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                 AND COALESCE(try_strptime(month, '%Y-%m-%d %H:%M:%S'), try_strptime(month, '%Y-%m-%d')) IS NOT NULL)) = 0 THEN 'time'
            WHEN COUNT(*) FILTER (WHERE month IS NOT NULL AND NOT (length(month) <= 40
                 AND lower(trim(month, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('january','february','march','april','may','june','july','august','september','october','november','december','jan','feb','mar','apr','jun','jul','aug','sep','oct','nov','dec'))) = 0 THEN 'time'
            WHEN COUNT(DISTINCT month) <= 50 AND COUNT(DISTINCT month) < COUNT(*) * 0.5 THEN 'category'
            ELSE 'ignored' END
FROM purchases
UNION ALL
SELECT 'sold_at' AS "column", 9 AS position, 'time' AS role
UNION ALL
SELECT 'loaded_at' AS "column", 10 AS position, 'time' AS role
UNION ALL
SELECT 'note', 11,
       CASE WHEN COUNT(*) FILTER (WHERE note IS NOT NULL AND NOT (length(note) <= 19
                 AND regexp_full_match(note, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                 AND COALESCE(try_strptime(note, '%Y-%m-%d %H:%M:%S'), try_strptime(note, '%Y-%m-%d')) IS NOT NULL)) = 0 THEN 'time'
            WHEN COUNT(*) FILTER (WHERE note IS NOT NULL AND NOT (length(note) <= 40
                 AND lower(trim(note, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('january','february','march','april','may','june','july','august','september','october','november','december','jan','feb','mar','apr','jun','jul','aug','sep','oct','nov','dec'))) = 0 THEN 'time'
            WHEN COUNT(DISTINCT note) <= 50 AND COUNT(DISTINCT note) < COUNT(*) * 0.5 THEN 'category'
            ELSE 'ignored' END
FROM purchases
)
