-- Customer messages as text, each once however often it was delivered.
SELECT DISTINCT decode(key) AS key, decode(value) AS value, topic, "partition", "offset",
       "timestamp" AT TIME ZONE 'UTC' AS "timestamp"
FROM customer_feed
