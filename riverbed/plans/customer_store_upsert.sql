-- Latest topic record per customer id upserted over the customer table's newest row.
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
), feed AS (
  SELECT custid, firstname, lastname, age, profession,
         row_number() OVER (PARTITION BY custid ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM decoded
  WHERE custid IS NOT NULL
), store AS (
  SELECT custid, firstname, lastname, age, profession,
         row_number() OVER (PARTITION BY custid ORDER BY batch DESC, firstname ASC NULLS FIRST,
                            lastname ASC NULLS FIRST, age ASC NULLS FIRST, profession ASC NULLS FIRST) AS rn
  FROM customer_store
  WHERE custid IS NOT NULL
)
SELECT COALESCE(f.custid, s.custid) AS custid,
       CASE WHEN f.custid IS NOT NULL THEN f.firstname ELSE s.firstname END AS firstname,
       CASE WHEN f.custid IS NOT NULL THEN f.lastname ELSE s.lastname END AS lastname,
       CASE WHEN f.custid IS NOT NULL THEN f.age ELSE s.age END AS age,
       CASE WHEN f.custid IS NOT NULL THEN f.profession ELSE s.profession END AS profession,
       CASE WHEN f.custid IS NOT NULL THEN 'feed' ELSE 'store' END AS source
FROM (SELECT * FROM feed WHERE rn = 1) f
FULL OUTER JOIN (SELECT * FROM store WHERE rn = 1) s ON f.custid = s.custid
