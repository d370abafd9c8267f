-- Ages plus 5 that are odd, with custid and batch.
SELECT custid, batch, age::BIGINT + 5 AS value
FROM customer_store
WHERE age IS NOT NULL AND (age::BIGINT + 5) % 2 <> 0
