SELECT f.customer_id, f.store AS store_name, f.product AS product_name, f.product_aisle,
       f.transaction_date, f.quantity, f.unit_price, f.final_amount, p.avg_unit_price,
       c.loyalty_points AS customer_points
FROM facts f
JOIN products p USING (product, product_aisle)
JOIN customers c USING (customer_id)
