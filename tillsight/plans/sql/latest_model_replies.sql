SELECT run_id, kind, arg_max(reply_id, (received_at, reply_id)) AS reply_id, MAX(received_at) AS received_at,
       arg_max(error IS NULL, (received_at, reply_id)) AS ok, COUNT(*) AS attempts,
       COUNT(error) AS failed
FROM model_replies GROUP BY run_id, kind
