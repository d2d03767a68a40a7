SELECT product_key, customer_id, store AS store_name, transaction_date, product AS product_name,
       product_aisle AS aisle, _ingested_at
FROM keyed
WHERE product IS NOT NULL AND product_aisle IS NOT NULL
