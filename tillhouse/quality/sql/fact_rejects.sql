SELECT * EXCLUDE (_source_file, ingestion_date),
       CASE WHEN customer_id IS NULL THEN 'no_customer'
            WHEN store_name IS NULL THEN 'no_store'
            WHEN product_name IS NULL THEN 'no_product'
            WHEN aisle IS NULL THEN 'no_aisle'
            WHEN final_amount IS NULL THEN 'no_amount'
            WHEN round(final_amount, 9) < 0 THEN 'negative_amount' END AS reason
FROM raw_grocery_transactions
WHERE reason IS NOT NULL
