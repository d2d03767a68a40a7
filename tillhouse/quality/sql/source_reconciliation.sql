WITH last_loads AS (
    SELECT *, (transaction_id, quantity, unit_price, total_amount, discount_amount, final_amount,
               loyalty_points) AS content
    FROM logs
    WHERE log <> 'both'
    QUALIFY _ingested_at = max(_ingested_at) OVER (
        PARTITION BY log, customer_id, store_name, transaction_date, product_name, aisle)
),
contents AS (
    SELECT customer_id, store_name, transaction_date, product_name, aisle, content,
           count(*) FILTER (log = 'extract') AS in_source,
           count(*) FILTER (log = 'stored') AS loaded
    FROM last_loads
    GROUP BY ALL
)
SELECT customer_id, store_name, transaction_date, product_name, aisle,
       CASE WHEN sum(loaded) = 0 THEN 'not_loaded'
            WHEN sum(in_source) = 0 THEN 'gone_from_source'
            ELSE 'differs' END AS status,
       sum(in_source)::BIGINT AS source_rows, sum(loaded)::BIGINT AS loaded_rows
FROM contents
GROUP BY ALL
HAVING bool_or(in_source <> loaded)
