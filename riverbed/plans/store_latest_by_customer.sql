-- The customer table's row of the newest batch per customer, ties by the least row.
SELECT custid, firstname, lastname, age, profession, batch
FROM (
  SELECT *, row_number() OVER (PARTITION BY custid ORDER BY batch DESC, firstname ASC NULLS FIRST,
                               lastname ASC NULLS FIRST, age ASC NULLS FIRST, profession ASC NULLS FIRST) AS rn
  FROM customer_store
  WHERE custid IS NOT NULL
)
WHERE rn = 1
