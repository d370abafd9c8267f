-- Book messages per first failing validation outcome.
WITH texts AS (
  SELECT value,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS j
  FROM book_feed
)
SELECT outcome, COUNT(*)::BIGINT AS rows
FROM (
  SELECT CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN octet_length(value) = 0 THEN 'empty_value'
      WHEN j IS NULL THEN 'not_json_object'
      WHEN NOT (coalesce(json_type(j, '$.title'), 'NULL') IN ('VARCHAR', 'NULL')
                AND coalesce(json_type(j, '$.author'), 'NULL') IN ('VARCHAR', 'NULL')
                AND coalesce(json_type(j, '$.edition'), 'NULL') IN ('VARCHAR', 'NULL')
                AND coalesce(json_type(j, '$.year_written'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
                AND coalesce(json_type(j, '$.price'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))
        THEN 'wrong_field_kind'
      ELSE 'valid' END AS outcome
  FROM texts
)
GROUP BY outcome
