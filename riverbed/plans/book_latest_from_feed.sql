-- Latest book record per non-NULL key by (offset, partition); tombstoned keys left out.
SELECT decode(key) AS key, decode(value) AS value, "partition", "offset",
       "timestamp" AT TIME ZONE 'UTC' AS "timestamp"
FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM book_feed
  WHERE key IS NOT NULL
)
WHERE rn = 1 AND value IS NOT NULL
