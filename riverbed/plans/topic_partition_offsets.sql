-- Offset range, distinct offsets and time range per partition of both topics.
SELECT topic, "partition",
       MIN("offset") AS first_offset,
       MAX("offset") AS last_offset,
       COUNT(DISTINCT "offset")::BIGINT AS records,
       MIN("timestamp") AT TIME ZONE 'UTC' AS first_time,
       MAX("timestamp") AT TIME ZONE 'UTC' AS last_time
FROM (SELECT * FROM customer_feed UNION ALL BY NAME SELECT * FROM book_feed)
GROUP BY topic, "partition"
