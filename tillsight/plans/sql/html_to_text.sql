WITH t0 AS (
  SELECT doc_id, subject,
         regexp_replace(
           regexp_replace(
             replace(replace(replace(replace(
               regexp_replace(body, '(?s)<style.*?</style>', '', 'g'),
               '</tr>', chr(10)), '</h1>', chr(10) || chr(10)), '</h3>', chr(10)), '</li>', chr(10)),
             '<[^>]*>', ' ', 'g'),
           '[ ' || chr(9) || ']+', ' ', 'g') AS b
  FROM report_docs
)
, t1 AS (
  SELECT doc_id, subject,
         array_to_string(list_filter(
           list_transform(string_split(b, chr(10)),
                          lambda x: regexp_replace(x, '^[\s\x0B]+|[\s\x0B]+$', '', 'g')),
           lambda x: length(x) > 0), chr(10)) AS text
  FROM t0
)
, t2 AS (
  SELECT doc_id, text,
         '--- SYSTEM AUTO-GENERATED REPORT ---' || chr(10) || chr(10) || text || chr(10) || chr(10)
         || '--- END OF REPORT ---' || chr(10) || '(Rich HTML version safely compiled to: '
         || 'email_' || replace(trim(regexp_replace(subject, '[^A-Za-z0-9_\- ]', '', 'g'), ' '), ' ', '_')
         || '.html' || ')' AS body
  FROM t1
)
SELECT doc_id, text,
       CASE WHEN length(body) > 1700
            THEN substring(body, 1, 1700) || chr(10) || chr(10) || '...[REPORT TRUNCATED DUE TO URL LENGTH LIMITS]...'
            ELSE body END AS body_text,
       length(body) > 1700 AS truncated
FROM t2
