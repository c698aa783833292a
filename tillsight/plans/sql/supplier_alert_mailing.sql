WITH latest AS (
  SELECT reply_id, received_at FROM (
    SELECT reply_id, received_at,
           row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC, reply_id DESC) AS rn
    FROM model_replies WHERE kind = 'prediction') WHERE rn = 1
)
, a AS (SELECT * FROM -- include supplier_alerts --)
, k AS (
  SELECT a.*, l.received_at,
         'email_' || replace(trim(regexp_replace(a.subject, '[^A-Za-z0-9_\- ]', '', 'g'), ' '), ' ', '_') || '.html'
           AS file_name
  FROM a JOIN latest l USING (reply_id)
)
SELECT file_name,
       arg_max(subject, (received_at, reply_id, product_no)) AS subject,
       arg_max(run_id, (received_at, reply_id, product_no)) AS run_id,
       arg_max(reply_id, (received_at, reply_id, product_no)) AS reply_id,
       arg_max(product, (received_at, reply_id, product_no)) AS product,
       arg_max(action, (received_at, reply_id, product_no)) AS action,
       arg_max(change, (received_at, reply_id, product_no)) AS change,
       arg_max(confidence, (received_at, reply_id, product_no)) AS confidence,
       COUNT(*) AS writes
FROM k GROUP BY file_name
