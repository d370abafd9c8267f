-- Micro-batch of each landed file at two files per batch, counted within its directory.
SELECT file_name, file_time AT TIME ZONE 'UTC' AS file_time,
       ((row_number() OVER (PARTITION BY directory ORDER BY file_time, file_name) - 1) // 2)::BIGINT AS batch_id,
       lines
FROM (
  SELECT directory, file_name, MIN(file_time) AS file_time, COUNT(*)::BIGINT AS lines
  FROM (SELECT 1 AS directory, file_name, file_time FROM customer_files
        UNION ALL SELECT 2, file_name, file_time FROM txn_files
        UNION ALL SELECT 3, file_name, file_time FROM book_files)
  GROUP BY directory, file_name
)
