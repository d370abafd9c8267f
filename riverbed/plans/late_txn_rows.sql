-- Transaction lines a 10-minute watermark drops when files stream two per batch.
WITH parts AS (
  SELECT file_name, line_no,
    list_transform(
      regexp_extract_all(value, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: NULLIF(CASE WHEN f LIKE '"%"' AND length(f) >= 2 THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS a
  FROM txn_files
), decoded AS (
  SELECT file_name, line_no,
    CASE WHEN regexp_full_match(a[1], '[+-]?[0-9]+') THEN TRY_CAST(a[1] AS BIGINT) END AS txnid,
    CASE WHEN regexp_full_match(a[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(a[2], '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(a[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
           THEN try_strptime(a[2], '%Y-%m-%dT%H:%M:%SZ') END AS txndate,
    CASE WHEN regexp_full_match(a[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(a[3] AS DECIMAL(12,2)) END AS amount,
    a[4] AS category, a[5] AS product, a[6] AS city, a[7] AS state, a[8] AS payment
  FROM parts
), files AS (
  SELECT file_name, ((row_number() OVER (ORDER BY file_time, file_name) - 1) // 2)::BIGINT AS batch_id
  FROM (SELECT file_name, MIN(file_time) AS file_time FROM txn_files GROUP BY file_name)
), batches AS (
  SELECT f.batch_id, MAX(d.txndate) AS batch_max
  FROM files f LEFT JOIN decoded d ON d.file_name = f.file_name
  GROUP BY f.batch_id
), seen AS (
  SELECT batch_id, MAX(batch_max) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen_max
  FROM batches
), cutoffs AS (
  SELECT batch_id + 2 AS batch_id, seen_max - INTERVAL 10 MINUTE AS cutoff FROM seen
)
SELECT d.file_name, d.line_no, d.txndate, f.batch_id, c.cutoff
FROM decoded d JOIN files f ON d.file_name = f.file_name JOIN cutoffs c ON c.batch_id = f.batch_id
WHERE d.txndate <= c.cutoff
