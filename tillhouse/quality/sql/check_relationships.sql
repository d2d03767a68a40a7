SELECT 'customer' AS dimension, customer_id::VARCHAR AS member, NULL::VARCHAR AS aisle,
       count(*) AS orphan_rows
FROM source_lines ANTI JOIN raw_grocery_transactions USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
UNION ALL
SELECT 'store', store, NULL, count(*)
FROM source_lines ANTI JOIN keyed USING (store)
WHERE store IS NOT NULL
GROUP BY store
UNION ALL
SELECT 'product', product, product_aisle, count(*)
FROM source_lines ANTI JOIN keyed USING (product, product_aisle)
WHERE product IS NOT NULL AND product_aisle IS NOT NULL
GROUP BY product, product_aisle
