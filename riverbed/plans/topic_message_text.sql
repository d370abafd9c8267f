-- Records of both topics with key and value as text.
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset",
       "timestamp" AT TIME ZONE 'UTC' AS "timestamp"
FROM (SELECT * FROM customer_feed UNION ALL BY NAME SELECT * FROM book_feed)
