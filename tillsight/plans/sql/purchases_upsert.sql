WITH v AS (SELECT purchase_id, COUNT(DISTINCT loaded_at) AS versions FROM purchases GROUP BY 1)
, cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY loaded_at DESC) AS rn
    FROM purchases) WHERE rn = 1
)
SELECT cur.*, v.versions FROM cur JOIN v USING (purchase_id)
