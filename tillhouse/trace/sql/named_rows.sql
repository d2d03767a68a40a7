SELECT * FROM staged WHERE store_name IS NOT NULL AND product_name IS NOT NULL
