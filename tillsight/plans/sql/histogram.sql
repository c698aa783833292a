-- current lines --
, long AS (SELECT 'quantity' AS measure, CAST(quantity AS DOUBLE) AS v FROM cur WHERE quantity IS NOT NULL
           UNION ALL SELECT 'total_amount', total_amount FROM cur WHERE total_amount IS NOT NULL)
, st AS (SELECT measure, MIN(v) AS lo, MAX(v) AS hi, LEAST(15, COUNT(DISTINCT v)) AS k FROM long GROUP BY 1)
, bins AS (SELECT measure, lo, hi, k, UNNEST(range(1, k + 1)) AS bin FROM st WHERE k >= 2)
, binned AS (SELECT l.measure,
                    1 + list_count(list_filter(range(1, s.k), lambda j: s.lo + j * (s.hi - s.lo) / s.k < l.v)) AS bin
             FROM long l JOIN st s USING (measure) WHERE s.k >= 2)
, counts AS (SELECT measure, bin, COUNT(*) AS c FROM binned GROUP BY 1, 2)
, edges AS (SELECT measure, CAST(bin AS INTEGER) AS bin,
                   CASE WHEN bin = 1 THEN lo - (hi - lo) * 0.001 ELSE lo + (bin - 1) * (hi - lo) / k END AS lower,
                   lo + bin * (hi - lo) / k AS upper
            FROM bins)
SELECT e.measure, e.bin, e.lower, e.upper, printf('%.1f', e.lower) || '-' || printf('%.1f', e.upper) AS label,
       COALESCE(c.c, 0) AS count
FROM edges e LEFT JOIN counts c ON c.measure = e.measure AND c.bin = e.bin
