-- Customer messages split into valid records and malformed ones kept with their raw text.
WITH parts AS (
  SELECT "partition", "offset", value,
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
), checked AS (
  SELECT *, (value IS NOT NULL AND octet_length(value) > 0 AND len(a) = 5 AND custid IS NOT NULL
             AND (a[4] IS NULL OR age IS NOT NULL)) AS ok
  FROM decoded
)
SELECT "partition", "offset", CASE WHEN ok THEN 'valid' ELSE 'malformed' END AS status, decode(value) AS raw,
       CASE WHEN ok THEN custid END AS custid, CASE WHEN ok THEN firstname END AS firstname,
       CASE WHEN ok THEN lastname END AS lastname, CASE WHEN ok THEN age END AS age,
       CASE WHEN ok THEN profession END AS profession
FROM checked
