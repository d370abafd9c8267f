-- Landed customer files whose numbered lines equal an earlier file's, with the first such file.
WITH per_file AS (
  SELECT file_name, MIN(file_time) AS file_time, COUNT(*) AS lines,
         string_agg(CAST(line_no AS VARCHAR) || chr(1) || value, chr(2) ORDER BY line_no) AS content
  FROM customer_files
  GROUP BY file_name
), ranked AS (
  SELECT *,
         first_value(file_name) OVER (PARTITION BY content ORDER BY file_time, file_name) AS copy_of,
         row_number() OVER (PARTITION BY content ORDER BY file_time, file_name) AS n
  FROM per_file
)
SELECT file_name, file_time AT TIME ZONE 'UTC' AS file_time, lines::BIGINT AS lines, copy_of
FROM ranked
WHERE n > 1
