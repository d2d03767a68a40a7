WITH
-- Every name that occurs, with its title case.
titles AS (
    SELECT spelling,
           coalesce(array_to_string(list_transform(
               regexp_extract_all(spelling, '(?s)[^\s\v\[\]{}()/|\\<>!?@"^#$&~_,.:;*%+\-]+|.'),
               lambda word: upper(left(word, 1)) || lower(substr(word, 2))), ''), '') AS title
    FROM (SELECT unnest([store_name, product_name, aisle]) FROM raw_grocery_transactions
          UNION
          SELECT unnest([store_name, product_name, aisle]) FROM grocery_transactions) n(spelling)
    WHERE spelling IS NOT NULL
),
-- The source table, stamped one day after the newest load.
next_extract AS (
    SELECT *, 'postgres_table:grocery_transactions' AS _source_file,
           (SELECT coalesce(max(_ingested_at), TIMESTAMP '2000-01-01') + INTERVAL 1 DAY
            FROM raw_grocery_transactions) AS _ingested_at
    FROM grocery_transactions
),
-- Three logs: the 'stored' one, the 'extract' alone, and 'both' together.
logs AS (
    SELECT unnest(['stored', 'both']) AS log, * FROM raw_grocery_transactions
    UNION ALL BY NAME
    SELECT unnest(['extract', 'both']) AS log, *, _ingested_at::DATE AS ingestion_date
    FROM next_extract
),
staged_logs AS (
    SELECT log, customer_id::VARCHAR AS customer_id, store_name, transaction_date, aisle,
           product_name, round(quantity)::BIGINT AS quantity,
           unit_price::VARCHAR::DECIMAL(38, 9) AS unit_price,
           total_amount::VARCHAR::DECIMAL(38, 9) AS total_amount,
           discount_amount::VARCHAR::DECIMAL(38, 9) AS discount_amount,
           final_amount::VARCHAR::DECIMAL(38, 9) AS final_amount,
           loyalty_points, _ingested_at, ingestion_date
    FROM logs
),
-- Staged rows with their standard names, keys, sale day and validity.
keyed_logs AS (
    SELECT l.*, s.title AS store, p.title AS product, a.title AS product_aisle,
           transaction_date::DATE AS sale_day,
           coalesce(customer_id || store_name || product_name || aisle IS NOT NULL
                    AND final_amount >= 0, false) AS is_valid,
           md5(array_to_string(list_transform(
               [customer_id, store_name,
                regexp_replace(strftime(transaction_date, '%Y-%m-%d %H:%M:%S.%f'),
                               '(\.000)?000$', '') || '+00',
                product_name, aisle],
               lambda part: coalesce(part, '_dbt_utils_surrogate_key_null_')), '-'))
               AS transaction_key,
           md5(coalesce(customer_id, '_dbt_utils_surrogate_key_null_')) AS customer_key,
           md5(s.title) AS store_key,
           md5(p.title || '-' || coalesce(a.title, '_dbt_utils_surrogate_key_null_')) AS product_key
    FROM staged_logs l
    LEFT JOIN titles s ON s.spelling = l.store_name
    LEFT JOIN titles p ON p.spelling = l.product_name
    LEFT JOIN titles a ON a.spelling = l.aisle
),
-- Valid rows, numbered from the newest delivery of their line.
ranked_logs AS (
    SELECT *, row_number() OVER (
               PARTITION BY log, customer_id, store_name, transaction_date, product_name, aisle
               ORDER BY _ingested_at DESC, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
                        total_amount DESC NULLS LAST, discount_amount DESC NULLS LAST,
                        final_amount DESC, loyalty_points DESC NULLS LAST) AS delivery_rank
    FROM keyed_logs
    WHERE is_valid
),
summaries AS (
    SELECT log, store AS store_name, product AS product_name, product_aisle,
           sale_day AS transaction_date, count(*) AS total_transactions,
           sum(quantity)::BIGINT AS total_items_sold,
           round(sum(total_amount), 2) AS total_revenue,
           round(sum(discount_amount), 2) AS total_discount,
           round(sum(final_amount), 2) AS net_revenue,
           -- Whole-number division, since DuckDB divides decimals as doubles.
           (((sum(final_amount) * 1000000000)::HUGEINT // count(*) + 5000000) // 10000000)
               ::DECIMAL(36, 0) * 0.01 AS avg_basket_value,
           sum(loyalty_points)::BIGINT AS total_loyalty_pts,
           max(ingestion_date) AS last_ingestion_date
    FROM ranked_logs
    WHERE delivery_rank = 1
    GROUP BY log, store, product, product_aisle, sale_day
),
staged AS (SELECT * EXCLUDE (log) FROM staged_logs WHERE log = 'stored'),
keyed AS (SELECT * FROM keyed_logs WHERE log = 'stored'),
facts AS (SELECT * FROM ranked_logs WHERE log = 'stored' AND delivery_rank = 1),
summary AS (SELECT * EXCLUDE (log, last_ingestion_date) FROM summaries WHERE log = 'stored'),
-- The row that each customer's points come from.
customers AS (
    SELECT *, min(_ingested_at) OVER (PARTITION BY customer_id) AS first_ingested_at
    FROM keyed
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY transaction_date DESC NULLS LAST, _ingested_at DESC,
                 loyalty_points DESC NULLS LAST) = 1
),
products AS (
    SELECT product_key, product, product_aisle,
           (sign(sum(unit_price))
            * (((abs(sum(unit_price)) * 1000000000)::HUGEINT // nullif(count(unit_price), 0)
                + 5000000) // 10000000))::DECIMAL(36, 0) * 0.01 AS avg_unit_price
    FROM keyed
    WHERE product IS NOT NULL
    GROUP BY ALL
),
-- The source table with standard names; then its valid lines; then those that have a time.
source_lines AS (
    SELECT l.*, s.title AS store, p.title AS product, a.title AS product_aisle,
           transaction_date::DATE AS sale_day,
           date_trunc('week', transaction_date)::DATE AS week_start,
           final_amount::VARCHAR::DECIMAL(38, 9) AS amount
    FROM grocery_transactions l
    LEFT JOIN titles s ON s.spelling = l.store_name
    LEFT JOIN titles p ON p.spelling = l.product_name
    LEFT JOIN titles a ON a.spelling = l.aisle
),
sales AS (
    SELECT * FROM source_lines
    WHERE customer_id IS NOT NULL AND store || product || product_aisle IS NOT NULL
      AND final_amount >= 0
),
dated_sales AS (SELECT * FROM sales WHERE transaction_date IS NOT NULL),
baskets AS (SELECT DISTINCT transaction_id, product FROM sales WHERE transaction_id IS NOT NULL),
-- All JSON texts. DuckDB prints numbers its own way, so a marked copy has them as text, like "§1e2§".
json_texts AS (
    SELECT file_id, record_id, try_cast(json_text AS JSON) AS document,
           try_cast(array_to_string(list_transform(
               regexp_extract_all(json_text, '(?s)"(?:[^"\\]|\\.)*"|[0-9-][0-9.eE+-]*|[^"0-9-]+'),
               lambda token: regexp_replace(token, '^[0-9-].*', '"§\0§"')), '') AS JSON) AS marked
    FROM (FROM export_files UNION ALL BY NAME FROM export_records)
),
-- Export files with their objects, or null if they are not an array of objects.
opened_files AS (
    SELECT file_id, marked,
           CASE WHEN json_type(document) = 'ARRAY'
                 AND len(list_filter(json_type(document, '$[*]'), lambda t: t <> 'OBJECT')) = 0
                THEN json_extract(document, '$[*]') END AS objects
    FROM json_texts
    WHERE record_id IS NULL
),
json_objects AS (
    SELECT file_id, unnest(objects) AS o, unnest(json_extract(marked, '$[*]')) AS marked
    FROM opened_files
    WHERE objects IS NOT NULL
    UNION ALL BY NAME
    SELECT record_id, document AS o, marked FROM json_texts
    WHERE file_id IS NULL AND json_type(document) = 'OBJECT'
),
-- A value's JSON text casts to a number only if it is one, since text keeps its quotes.
json_records AS (
    SELECT file_id, record_id, texts[1] AS transaction_id,
           CASE WHEN id = floor(id) THEN try_cast(id AS BIGINT) END AS customer_id,
           texts[2] AS store_name, texts[3] AS transaction_date, texts[4] AS aisle,
           texts[5] AS product_name,
           try_cast((o -> 'quantity')::VARCHAR AS DOUBLE) AS quantity,
           try_cast((o -> 'unit_price')::VARCHAR AS DOUBLE) AS unit_price,
           try_cast((o -> 'total_amount')::VARCHAR AS DOUBLE) AS total_amount,
           try_cast((o -> 'discount_amount')::VARCHAR AS DOUBLE) AS discount_amount,
           try_cast((o -> 'final_amount')::VARCHAR AS DOUBLE) AS final_amount,
           CASE WHEN points = floor(points) THEN try_cast(points AS BIGINT) END AS loyalty_points
    FROM (SELECT *, try_cast((o -> 'customer_id')::VARCHAR AS DECIMAL(38, 18)) AS id,
                 try_cast((o -> 'loyalty_points')::VARCHAR AS DECIMAL(38, 18)) AS points,
                 list_transform(
                     json_extract_string(marked, ['transaction_id', 'store_name',
                                                  'transaction_date', 'aisle', 'product_name']),
                     lambda text: regexp_replace(text, '"?§([0-9.eE+-]+)§"?', '\1', 'g')) AS texts
          FROM json_objects)
),
-- Every convertible cell of the all-text extract, read in each of the staging types.
text_cells AS (
    SELECT row_id, column_name, "before",
           regexp_replace(trimmed, '^([0-9]+)\.0$', '\1') AS identifier,
           try_cast(try_cast(number AS DECIMAL(38, 0)) AS BIGINT) AS whole,
           try_cast(number AS DECIMAL(38, 9)) AS amount,
           try_cast(nullif(regexp_extract(moment, '^.{10}(.[0-9:.]+)?'), '') AS TIMESTAMP)
               - coalesce(try_cast(regexp_extract(moment, '\+(..:..)$', 1) || ':00' AS INTERVAL),
                          -try_cast(regexp_extract(moment, '-(..:..)$', 1) || ':00' AS INTERVAL),
                          INTERVAL 0 HOUR) AS instant
    FROM (SELECT *, trim("before", ' ') AS trimmed,
                 nullif(regexp_extract(trimmed, '^[+-]?[0-9]+(\.[0-9]+)?$'), '') AS number,
                 regexp_extract(trimmed, '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                || '(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?$') AS moment
          FROM untyped_transactions
          UNPIVOT INCLUDE NULLS ("before" FOR column_name IN (
              customer_id, transaction_date, quantity, unit_price, total_amount, discount_amount,
              final_amount, loyalty_points)))
)
