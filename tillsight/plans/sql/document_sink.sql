WITH d AS (
  SELECT *, 'email_' || replace(trim(regexp_replace(subject, '[^A-Za-z0-9_\- ]', '', 'g'), ' '), ' ', '_') || '.html' AS file_name
  FROM report_docs
)
SELECT file_name, arg_max(subject, seq) AS subject, arg_max(body, seq) AS body, arg_max(doc_id, seq) AS doc_id,
       MAX(seq) AS seq, COUNT(*) AS writes
FROM d GROUP BY file_name
