-- Count, total, max, min and mean of the customers' ages.
SELECT COUNT(age)::BIGINT AS count,
       SUM(age)::DOUBLE AS total,
       MAX(age) AS max_value,
       MIN(age) AS min_value,
       AVG(age)::DOUBLE AS mean
FROM customer_store
