-- current lines --
, stores_ AS (SELECT DISTINCT store_id FROM cur)
, cats AS (SELECT DISTINCT store_id, category FROM cur WHERE category IS NOT NULL)
, ranked AS (SELECT store_id, category AS term,
                    CAST(row_number() OVER (PARTITION BY store_id ORDER BY category COLLATE "binary") - 1 AS INTEGER) AS position
             FROM cats)
, terms AS (SELECT store_id, position, term FROM ranked WHERE position < 5
            UNION ALL
            SELECT store_id, 0, 'business market' FROM stores_ WHERE store_id NOT IN (SELECT store_id FROM cats))
SELECT store_id, position, term, replace(url_encode(term || ' business market'), '%2F', '/') AS query
FROM terms
