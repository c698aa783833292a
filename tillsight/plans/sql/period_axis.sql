WITH labels AS (SELECT DISTINCT month AS label FROM purchases WHERE month IS NOT NULL)
, named AS (
  SELECT label, CASE lower(trim(label, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
      WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2
      WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4
      WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7
      WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9
      WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11 WHEN 'nov' THEN 11
      WHEN 'december' THEN 12 WHEN 'dec' THEN 12 END AS month_no
  FROM labels)
, m AS (SELECT month_no, COUNT(*) AS n_labels FROM named WHERE month_no IS NOT NULL GROUP BY 1)
SELECT ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month_no] AS period,
       CAST(month_no AS INTEGER) AS month_no,
       CAST(row_number() OVER (ORDER BY month_no) - 1 AS INTEGER) AS period_idx, n_labels
FROM m
