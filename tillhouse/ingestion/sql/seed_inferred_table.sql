WITH records AS (FROM json_objects WHERE record_id IS NULL),
cells AS (
    SELECT unnest(json_keys(o)) AS column_name, unnest(json_type(o, '$.*')) AS kind,
           regexp_replace(unnest(json_extract_string(marked, '$.*')),
                          '"?§([0-9.eE+-]+)§"?', '\1', 'g') AS written
    FROM records
),
typed AS (
    SELECT column_name,
           CASE WHEN bool_and(kind LIKE '%INT' AND try_cast(written AS BIGINT) IS NOT NULL)
                     FILTER (kind <> 'NULL') THEN 'bigint'
                WHEN bool_and(kind LIKE '%INT' OR kind = 'DOUBLE') FILTER (kind <> 'NULL')
                     THEN 'double'
                WHEN bool_and(kind = 'BOOLEAN') FILTER (kind <> 'NULL') THEN 'boolean'
                ELSE 'string' END AS column_type,
           (SELECT count(*) FROM records) - count(*) FILTER (kind <> 'NULL') AS null_count
    FROM cells
    GROUP BY column_name
)
SELECT column_name, column_type,
       CASE WHEN column_type = 'bigint' THEN try_cast(written AS BIGINT) END AS bigint_value,
       CASE WHEN column_type = 'double' THEN try_cast(written AS DOUBLE) END AS double_value,
       CASE WHEN column_type = 'boolean' THEN written = 'true' END AS boolean_value,
       CASE WHEN column_type = 'string' THEN written END AS string_value,
       sum(times)::BIGINT AS row_count
FROM (SELECT column_name, written, 1 AS times FROM cells WHERE kind <> 'NULL'
      UNION ALL
      SELECT column_name, NULL, null_count FROM typed WHERE null_count > 0)
JOIN typed USING (column_name)
GROUP BY ALL
