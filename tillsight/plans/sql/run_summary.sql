-- current lines --
, rows_ AS (SELECT store_id, COUNT(*) AS n_rows, COUNT(DISTINCT category) AS n_categories FROM cur GROUP BY 1)
, feed AS (SELECT store_id, COUNT(*) AS n FROM -- include anomaly_feed -- GROUP BY 1)
, risk AS (SELECT store_id, COUNT(*) AS n FROM -- include risk_scores -- WHERE risk_level <> 'LOW' GROUP BY 1)
, hhi AS (SELECT store_id, hhi FROM -- include concentration_hhi --)
SELECT r.store_id, r.n_rows, r.n_categories, COALESCE(feed.n, 0) AS n_anomalies,
       COALESCE(risk.n, 0) AS n_risks, COALESCE(hhi.hhi, 0) AS hhi
FROM rows_ r LEFT JOIN feed USING (store_id) LEFT JOIN risk USING (store_id) LEFT JOIN hhi USING (store_id)
