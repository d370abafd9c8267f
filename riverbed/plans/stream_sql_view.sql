-- Customer topic records per profession, and landed books per author.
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
), texts AS (
  SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM book_files
)
SELECT kind, name, COUNT(*)::BIGINT AS count
FROM (SELECT 'profession' AS kind, profession AS name FROM decoded
      UNION ALL
      SELECT 'author', CASE WHEN json_type(j, '$.author') = 'VARCHAR' THEN json_extract_string(j, '$.author') END
      FROM texts)
GROUP BY kind, name
