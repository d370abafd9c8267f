-- Customer messages replayed from offset 50 of partition 0 (other partitions from the start), decoded.
WITH parts AS (
  SELECT key, value, "partition", "offset", "timestamp",
    list_transform(
      regexp_extract_all(decode(value), '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: NULLIF(CASE WHEN f LIKE '"%"' AND length(f) >= 2 THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS a
  FROM customer_feed
  WHERE "partition" <> 0 OR "offset" >= 50
), decoded AS (
  SELECT *,
    CASE WHEN regexp_full_match(a[1], '[+-]?[0-9]+') THEN TRY_CAST(a[1] AS INTEGER) END AS custid,
    a[2] AS firstname,
    a[3] AS lastname,
    CASE WHEN regexp_full_match(a[4], '[+-]?[0-9]+') THEN TRY_CAST(a[4] AS INTEGER) END AS age,
    a[5] AS profession
  FROM parts
)
SELECT decode(key) AS key, decode(value) AS value, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
       custid, firstname, lastname, age, profession
FROM decoded
