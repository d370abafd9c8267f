-- Records, ages present and min, max, mean age per profession.
WITH parts AS (
  SELECT "partition", "offset", "timestamp",
    list_transform(
      regexp_extract_all(decode(value), '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: NULLIF(CASE WHEN f LIKE '"%"' AND length(f) >= 2 THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS a
  FROM customer_feed
), decoded AS (
  SELECT *,
    CASE WHEN regexp_full_match(a[1], '[+-]?[0-9]+') THEN TRY_CAST(a[1] AS INTEGER) END AS custid,
    a[2] AS firstname,
    a[3] AS lastname,
    CASE WHEN regexp_full_match(a[4], '[+-]?[0-9]+') THEN TRY_CAST(a[4] AS INTEGER) END AS age,
    a[5] AS profession
  FROM parts
)
SELECT profession,
       COUNT(*)::BIGINT AS records,
       COUNT(age)::BIGINT AS ages,
       MIN(age) AS min_age,
       MAX(age) AS max_age,
       AVG(age)::DOUBLE AS mean_age
FROM decoded
GROUP BY profession
