SELECT 'customer' AS dimension, customer_key AS member_key, customer_id, loyalty_points
FROM customers
UNION ALL BY NAME
SELECT DISTINCT 'store' AS dimension, store_key AS member_key, store AS store_name
FROM keyed
WHERE store IS NOT NULL
UNION ALL BY NAME
SELECT 'product' AS dimension, product_key AS member_key, product AS product_name,
       product_aisle AS aisle, avg_unit_price
FROM products
