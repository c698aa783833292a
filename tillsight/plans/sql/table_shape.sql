WITH cols AS (
  SELECT column_name AS "column", CAST(ordinal_position - 1 AS INTEGER) AS position,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp'
                        ELSE lower(data_type) END AS dtype
  FROM information_schema.columns WHERE table_name = 'purchases'
)
SELECT "column", position, dtype, (SELECT COUNT(*) FROM purchases) AS n_rows,
       CAST((SELECT COUNT(*) FROM cols) AS INTEGER) AS n_columns
FROM cols
