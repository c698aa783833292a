-- current lines --
, cats AS (SELECT DISTINCT store_id, category FROM cur WHERE category IS NOT NULL)
, p AS (SELECT store_id, category, tier, cumulative_pct FROM -- include pareto_abc --)
, m AS (SELECT store_id, category, rank AS decision_rank FROM -- include decision_matrix --)
, s AS (SELECT store_id, category, score AS sensitivity_score FROM -- include sensitivity --)
, r AS (SELECT store_id, category, risk_score, risk_level FROM -- include risk_scores --)
, c AS (SELECT store_id, category, change_pct, momentum FROM -- include period_comparison --)
, h AS (SELECT store_id, hhi, band AS hhi_band FROM -- include concentration_hhi --)
, t AS (SELECT store_id, trend FROM -- include trend_fit --)
SELECT cats.store_id, cats.category, p.tier, p.cumulative_pct, m.decision_rank, s.sensitivity_score,
       r.risk_score, r.risk_level, c.change_pct, c.momentum, h.hhi, h.hhi_band, t.trend
FROM cats
LEFT JOIN p USING (store_id, category) LEFT JOIN m USING (store_id, category)
LEFT JOIN s USING (store_id, category) LEFT JOIN r USING (store_id, category)
LEFT JOIN c USING (store_id, category) LEFT JOIN h USING (store_id) LEFT JOIN t USING (store_id)
