-- Transactions, refunds and refund share per (city, state, UTC day) of landed transactions.
WITH parts AS (
  SELECT list_transform(
      regexp_extract_all(value, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: NULLIF(CASE WHEN f LIKE '"%"' AND length(f) >= 2 THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS a
  FROM txn_files
  WHERE value <> ''
), decoded AS (
  SELECT a[6] AS city, a[7] AS state,
    CAST(CASE WHEN regexp_full_match(a[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(a[2], '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(a[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
           THEN try_strptime(a[2], '%Y-%m-%dT%H:%M:%SZ') END AS DATE) AS txn_day,
    CASE WHEN regexp_full_match(a[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(a[3] AS DECIMAL(12,2)) END AS amount
  FROM parts
)
SELECT city, state, txn_day,
       COUNT(*)::BIGINT AS txn_count,
       COUNT(*) FILTER (WHERE amount < 0)::BIGINT AS refunds,
       COUNT(*) FILTER (WHERE amount < 0)::DOUBLE / COUNT(*) AS refund_share
FROM decoded
WHERE txn_day IS NOT NULL
GROUP BY city, state, txn_day
