-- First 20 rows of the customer table in the stated order.
SELECT custid, firstname, lastname, age, profession, batch
FROM customer_store
ORDER BY custid NULLS FIRST, batch NULLS FIRST, firstname NULLS FIRST, lastname NULLS FIRST,
         age NULLS FIRST, profession NULLS FIRST
LIMIT 20
