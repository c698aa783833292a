-- current lines --
, m AS (SELECT store_id, strftime(sold_at, '%Y-%m') AS period,
               COALESCE(SUM(CAST(total_amount AS DECIMAL(20,2))), 0) AS y
        FROM cur WHERE sold_at IS NOT NULL GROUP BY 1, 2)
, a AS (SELECT store_id, y, row_number() OVER (PARTITION BY store_id ORDER BY period) - 1 AS i,
               COUNT(*) OVER (PARTITION BY store_id) AS n FROM m)
, f AS (SELECT store_id, ANY_VALUE(n) AS n,
               SUM(CAST(2 * i - (n - 1) AS DECIMAL(38,0)) * y) AS sxy2, SUM(y) AS sy
        FROM a GROUP BY 1)
, c AS (SELECT store_id, n, sxy2,
               CASE WHEN n >= 3 THEN CAST(sxy2 AS DOUBLE) / 2 / (n * (n * n - 1) / 12.0) END AS slope,
               CASE WHEN n >= 3 THEN CAST(sy AS DOUBLE) / n
                    - CAST(sxy2 AS DOUBLE) / 2 / (n * (n * n - 1) / 12.0) * (n - 1) / 2.0 END AS intercept
        FROM f)
, r AS (SELECT a.store_id,
               list_reduce(list(POWER(CAST(a.y AS DOUBLE) - c.intercept - c.slope * a.i, 2) ORDER BY a.i),
                           lambda acc, x: acc + x, 0.0) AS ss
        FROM a JOIN c USING (store_id) WHERE c.n >= 3 GROUP BY 1)
SELECT c.store_id, CAST(c.n AS INTEGER) AS n, slope, intercept,
       CASE WHEN c.n >= 3 THEN SQRT(r.ss / GREATEST(c.n - 2, 1)) END AS std_error,
       CASE WHEN c.n < 3 THEN 'insufficient_data' WHEN sxy2 > 0 THEN 'growing'
            WHEN sxy2 < 0 THEN 'declining' ELSE 'flat' END AS trend
FROM c LEFT JOIN r USING (store_id)
