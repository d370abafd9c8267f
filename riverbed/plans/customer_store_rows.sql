-- Every row of the customer table.
SELECT custid, firstname, lastname, age, profession, batch
FROM customer_store
