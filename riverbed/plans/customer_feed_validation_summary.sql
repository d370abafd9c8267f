-- Customer messages per first failing validation outcome.
WITH parts AS (
  SELECT value,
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
SELECT outcome, COUNT(*)::BIGINT AS rows
FROM (
  SELECT CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN octet_length(value) = 0 THEN 'empty_value'
      WHEN len(a) <> 5 THEN 'wrong_field_count'
      WHEN custid IS NULL THEN 'bad_custid'
      WHEN a[4] IS NOT NULL AND age IS NULL THEN 'bad_age'
      ELSE 'valid' END AS outcome
  FROM decoded
)
GROUP BY outcome
