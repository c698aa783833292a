-- current lines --
, latest AS (
  SELECT reply_id FROM (
    SELECT reply_id, row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC, reply_id DESC) AS rn
    FROM model_replies WHERE kind = 'prediction') WHERE rn = 1
)
, pp AS (SELECT * FROM -- include parse_predictions --)
, preds AS (SELECT run_id, product_no, product, predicted_change_percent FROM pp
            WHERE reply_id IN (SELECT reply_id FROM latest) AND status = 'ok' AND product_no >= 1
              AND predicted_change_percent IS NOT NULL)
, runs AS (SELECT run_id, store_id, strftime(as_of, '%Y-%m') AS base,
                  strftime(date_trunc('month', as_of) + INTERVAL 1 MONTH, '%Y-%m') AS nxt
           FROM analysis_runs WHERE store_id IS NOT NULL)
, sums AS (SELECT store_id, category, strftime(sold_at, '%Y-%m') AS period,
                  CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) AS v
           FROM cur WHERE sold_at IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2, 3)
, j AS (
  SELECT p.run_id, p.product_no, p.product, p.predicted_change_percent AS pr,
         (COALESCE(x.v, 0) - b.v) / b.v * 100 AS ac
  FROM preds p JOIN runs r USING (run_id)
  JOIN sums b ON b.store_id = r.store_id AND b.category = p.product AND b.period = r.base
  LEFT JOIN sums x ON x.store_id = r.store_id AND x.category = p.product AND x.period = r.nxt
  WHERE b.v > 0
)
SELECT run_id, product_no, product, pr AS predicted_change_pct, ac AS actual_change_pct,
       abs(pr - ac) AS abs_error,
       (pr > 0 AND ac > 0) OR (pr < 0 AND ac < 0) OR (pr = 0 AND ac = 0) AS direction_match
FROM j
