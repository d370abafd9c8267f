-- Customer messages as text lines stamped with today's UTC date.
SELECT "partition", "offset", decode(value) AS value, CAST(now() AT TIME ZONE 'UTC' AS DATE) AS current_dt
FROM customer_feed
