-- Each keyed book message with the updates of its book sent in the week after it, and both prices.
WITH messages AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" AS at, decode(key) AS code,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM (SELECT * FROM book_feed UNION ALL BY NAME SELECT * FROM book_updates)
), priced AS (
  SELECT *, CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 THEN TRY_CAST(json_extract(j, '$.price') AS DOUBLE) END AS price
  FROM messages
  WHERE code IS NOT NULL AND j IS NOT NULL
)
SELECT b.code, b."partition" AS book_partition, b."offset" AS book_offset, b.at AS announced_at, b.price,
       u."partition" AS update_partition, u."offset" AS update_offset, u.at AS updated_at, u.price AS new_price
FROM priced b JOIN priced u
  ON b.code = u.code AND b.topic = 'books' AND u.topic = 'book-updates'
 AND u.at BETWEEN b.at AND b.at + INTERVAL 7 DAY
