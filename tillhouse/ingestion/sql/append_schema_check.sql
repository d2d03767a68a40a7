WITH expected AS (
    SELECT ['customer_id', 'quantity', 'unit_price', 'total_amount', 'discount_amount',
            'final_amount', 'loyalty_points'] AS numbers,
           ['transaction_id', 'store_name', 'transaction_date', 'aisle', 'product_name']
               || numbers AS names
),
fields AS (
    SELECT file_id, unnest(json_keys(o)) AS name, unnest(json_type(o, '$.*')) AS kind
    FROM json_objects
),
drift AS (
    SELECT file_id, any_value(len(objects)) AS record_count,
           coalesce(string_agg(DISTINCT name, ',' ORDER BY name)
                    FILTER (NOT list_contains(names, name)), '') AS extra_fields,
           coalesce(string_agg(DISTINCT name, ',' ORDER BY name)
                    FILTER (list_contains(numbers, name)
                            AND kind NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')), '')
               AS mistyped_fields,
           list(DISTINCT name) AS found, any_value(names) AS wanted
    FROM opened_files LEFT JOIN fields USING (file_id), expected
    WHERE objects IS NOT NULL
    GROUP BY file_id
),
verdicts AS (
    SELECT *, coalesce(array_to_string(list_sort(list_filter(
               wanted, lambda name: record_count > 0 AND NOT list_contains(found, name))), ','), '')
               AS missing_fields
    FROM drift
)
SELECT file_id,
       CASE WHEN record_count IS NULL THEN 'unreadable'
            WHEN extra_fields || missing_fields || mistyped_fields = '' THEN 'appended'
            ELSE 'refused' END AS status,
       record_count, extra_fields, missing_fields, mistyped_fields
FROM export_files LEFT JOIN verdicts USING (file_id)
