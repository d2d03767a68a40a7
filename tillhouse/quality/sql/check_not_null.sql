SELECT transaction_id, customer_id, store_name, transaction_date, aisle, product_name, _ingested_at,
       concat_ws(',', CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
                 CASE WHEN customer_id IS NULL THEN 'customer_id' END,
                 CASE WHEN store_name IS NULL THEN 'store_name' END,
                 CASE WHEN transaction_date IS NULL THEN 'transaction_date' END,
                 CASE WHEN aisle IS NULL THEN 'aisle' END,
                 CASE WHEN product_name IS NULL THEN 'product_name' END) AS null_columns
FROM raw_grocery_transactions
WHERE null_columns <> ''
