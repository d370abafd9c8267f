-- Book messages split into valid books and malformed ones kept with their raw text.
WITH texts AS (
  SELECT "partition", "offset", decode(value) AS raw,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM book_feed
)
, checked AS (SELECT *, (j IS NOT NULL
            AND coalesce(json_type(j, '$.title'), 'NULL') IN ('VARCHAR', 'NULL')
            AND coalesce(json_type(j, '$.author'), 'NULL') IN ('VARCHAR', 'NULL')
            AND coalesce(json_type(j, '$.edition'), 'NULL') IN ('VARCHAR', 'NULL')
            AND coalesce(json_type(j, '$.year_written'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
            AND coalesce(json_type(j, '$.price'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')) AS ok FROM texts)
SELECT "partition", "offset", CASE WHEN ok THEN 'valid' ELSE 'malformed' END AS status, raw,
       CASE WHEN ok AND json_type(j, '$.title') = 'VARCHAR' THEN json_extract_string(j, '$.title') END AS title,
       CASE WHEN ok AND json_type(j, '$.author') = 'VARCHAR' THEN json_extract_string(j, '$.author') END AS author,
       CASE WHEN ok AND json_type(j, '$.year_written') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(j, '$.year_written') AS BIGINT) END AS year_written,
       CASE WHEN ok AND json_type(j, '$.edition') = 'VARCHAR' THEN json_extract_string(j, '$.edition') END AS edition,
       CASE WHEN ok AND json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract(j, '$.price') AS DOUBLE) END AS price
FROM checked
