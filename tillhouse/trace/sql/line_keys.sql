SELECT DISTINCT transaction_key, customer_id, store_name, transaction_date, product_name, aisle
FROM keyed
