-- Five-field customer messages split at every comma (trailing empty fields removed first).
SELECT "partition", "offset", parts[1] AS custid, parts[4] AS age, parts[5] AS profession
FROM (
  SELECT "partition", "offset", string_split(rtrim(decode(value), ','), ',') AS parts
  FROM customer_feed
  WHERE value IS NOT NULL
)
WHERE len(parts) = 5
