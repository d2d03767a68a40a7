SELECT customer_key, customer_id, loyalty_points, transaction_date AS last_transaction_date,
       first_ingested_at
FROM customers
