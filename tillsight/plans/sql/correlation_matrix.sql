-- current lines --
, p AS (SELECT CAST(quantity AS DECIMAL(20,0)) AS x, CAST(total_amount AS DECIMAL(20,2)) AS y FROM cur)
, s AS (SELECT COUNT(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
               SUM(x) FILTER (WHERE y IS NOT NULL) AS sx, SUM(y) FILTER (WHERE x IS NOT NULL) AS sy,
               SUM(CAST(x * y AS DECIMAL(38,4))) AS sxy,
               SUM(CAST(x * x AS DECIMAL(38,4))) FILTER (WHERE y IS NOT NULL) AS sxx,
               SUM(CAST(y * y AS DECIMAL(38,4))) FILTER (WHERE x IS NOT NULL) AS syy,
               COUNT(x) AS n_q, MIN(x) < MAX(x) AS v_q, COUNT(y) AS n_a, MIN(y) < MAX(y) AS v_a
        FROM p)
, v AS (SELECT *, CAST(CAST(n AS DECIMAL(38,0)) * sxy - sx * sy AS DOUBLE) AS cov,
               CAST(CAST(n AS DECIMAL(38,0)) * sxx - sx * sx AS DOUBLE) AS vx,
               CAST(CAST(n AS DECIMAL(38,0)) * syy - sy * sy AS DOUBLE) AS vy FROM s)
, x AS (SELECT *, CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cov / SQRT(vx * vy) END AS c FROM v)
SELECT 'quantity' AS measure_a, 'quantity' AS measure_b, n_q AS n,
       CASE WHEN n_q >= 2 AND v_q THEN 1.0 END AS corr FROM x
UNION ALL SELECT 'quantity', 'total_amount', n, c FROM x
UNION ALL SELECT 'total_amount', 'quantity', n, c FROM x
UNION ALL SELECT 'total_amount', 'total_amount', n_a, CASE WHEN n_a >= 2 AND v_a THEN 1.0 END FROM x
