WITH cells AS (
    SELECT 'staging' AS model, 'customer_id' AS column_name, customer_id AS cell FROM staged
    UNION ALL
    SELECT 'customers', unnest(['customer_key', 'customer_id']), unnest([customer_key, customer_id])
    FROM customers
    UNION ALL
    SELECT 'stores', unnest(['store_key', 'store_name']), unnest([store_key, store])
    FROM (SELECT DISTINCT store_key, store FROM keyed WHERE store IS NOT NULL)
    UNION ALL
    SELECT 'products', unnest(['product_key', 'product_name', 'aisle']),
           unnest([product_key, product, product_aisle])
    FROM products
    UNION ALL
    SELECT 'fact',
           unnest(['transaction_key', 'customer_key', 'store_key', 'product_key',
                   'transaction_date']),
           unnest([transaction_key, customer_key, store_key, product_key,
                   transaction_date::VARCHAR])
    FROM keyed WHERE is_valid
),
counted AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL),
checks AS (
    SELECT model, unnest(column_names) AS column_name, check_name
    FROM (VALUES
        ('staging', ['customer_id'], 'not_null'),
        ('customers', ['customer_key', 'customer_id'], 'not_null'),
        ('customers', ['customer_key', 'customer_id'], 'unique'),
        ('stores', ['store_key', 'store_name'], 'not_null'),
        ('stores', ['store_key'], 'unique'),
        ('products', ['product_key', 'product_name', 'aisle'], 'not_null'),
        ('products', ['product_key'], 'unique'),
        ('fact', ['transaction_key', 'customer_key', 'store_key', 'product_key',
                  'transaction_date'], 'not_null'),
        ('fact', ['transaction_key'], 'unique'),
        ('fact', ['customer_key', 'store_key', 'product_key'], 'relationships')
    ) declared(model, column_names, check_name)
),
results AS (
    SELECT model, column_name, check_name,
           coalesce(sum(CASE
               WHEN check_name = 'not_null' AND cell IS NULL THEN n
               WHEN check_name = 'unique' AND cell IS NOT NULL AND n > 1 THEN 1
               WHEN check_name = 'relationships' AND NOT EXISTS (
                   SELECT 1 FROM counted parent
                   WHERE parent.model <> 'fact' AND parent.column_name = c.column_name
                     AND parent.cell = c.cell) THEN n END), 0)::BIGINT AS failures
    FROM checks LEFT JOIN counted c USING (model, column_name)
    GROUP BY model, column_name, check_name
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
UNION ALL
SELECT 'staging', 'transaction_id', 'not_null', NULL, 'error'
