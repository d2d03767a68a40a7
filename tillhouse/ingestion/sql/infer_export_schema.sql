WITH fields AS (
    SELECT unnest(json_keys(o)) AS field_name, unnest(json_type(o, '$.*')) AS kind,
           unnest(json_extract(o, '$.*'))::VARCHAR AS written
    FROM json_objects
    WHERE record_id IS NOT NULL
)
SELECT field_name,
       CASE WHEN bool_and(kind LIKE '%INT' AND try_cast(written AS BIGINT) IS NOT NULL)
                 FILTER (kind <> 'NULL') THEN 'bigint'
            WHEN bool_and(kind LIKE '%INT' OR kind = 'DOUBLE') FILTER (kind <> 'NULL') THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') FILTER (kind <> 'NULL') THEN 'boolean'
            ELSE 'string' END AS field_type,
       count(*) FILTER (kind <> 'NULL') AS filled_count,
       filled_count < (SELECT count(record_id) FROM json_objects) AS nullable
FROM fields
GROUP BY field_name
