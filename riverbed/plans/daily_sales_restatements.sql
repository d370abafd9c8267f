-- How the total of each sales day grew with every day that transactions for it landed.
WITH parts AS (
  SELECT file_time, file_name, line_no,
    list_transform(
      regexp_extract_all(value, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: NULLIF(CASE WHEN f LIKE '"%"' AND length(f) >= 2 THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS a
  FROM txn_files
), decoded AS (
  SELECT file_time, file_name, line_no,
    CASE WHEN regexp_full_match(a[1], '[+-]?[0-9]+') THEN TRY_CAST(a[1] AS BIGINT) END AS txnid,
    CASE WHEN regexp_full_match(a[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(a[2], '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(a[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
           THEN try_strptime(a[2], '%Y-%m-%dT%H:%M:%SZ') END AS txndate,
    CASE WHEN regexp_full_match(a[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(a[3] AS DECIMAL(22,2)) END AS amount
  FROM parts
), counted AS (
  SELECT CAST(txndate AS DATE) AS sales_day, CAST(file_time AS DATE) AS known_on, amount
  FROM decoded
  WHERE txnid IS NOT NULL AND txndate IS NOT NULL AND amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY txnid ORDER BY file_time, file_name, line_no) = 1
), landed AS (
  SELECT sales_day, known_on, COUNT(*) AS added, SUM(amount) AS amount FROM counted GROUP BY ALL
)
SELECT sales_day, known_on, added,
       CAST(SUM(added) OVER so_far AS BIGINT) AS txn_count,
       CAST(SUM(amount) OVER so_far AS DECIMAL(22,2)) AS amount_total
FROM landed
WINDOW so_far AS (PARTITION BY sales_day ORDER BY known_on)
