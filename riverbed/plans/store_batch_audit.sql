-- Rows, distinct rows, repeated rows and customers per batch of the customer table.
SELECT batch,
       COUNT(*)::BIGINT AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customer_store s WHERE s.batch = b.batch))::BIGINT AS distinct_rows,
       COUNT(*)::BIGINT - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customer_store s WHERE s.batch = b.batch))::BIGINT AS repeated_rows,
       COUNT(DISTINCT custid)::BIGINT AS customers
FROM customer_store b
GROUP BY batch
