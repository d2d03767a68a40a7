SELECT transaction_key, customer_key, store_key, product_key, transaction_date, quantity,
       unit_price, total_amount, discount_amount, final_amount, loyalty_points, ingestion_date
FROM facts
